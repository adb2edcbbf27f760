"""Column expressions: string, time, formatting and JSON helpers."""

from marketlake.functions.columns import (
    coin_from_file_name,
    coin_label,
    day_start,
    days_between,
    epoch_ms_to_timestamp,
    epoch_ntz,
    format_usd,
    hours_between,
    landing_key,
    month_start,
    safe_ratio,
    elapsed_seconds,
    time_before_epoch,
    trim_whitespace,
    week_start,
)
from marketlake.functions.json import (
    is_falsy_body,
    is_single_json,
    json_kind,
    pair_time,
    pair_value,
    parse_document,
    parse_single_json,
    series,
    typed_series,
)

__all__ = [
    "coin_label",
    "day_start",
    "days_between",
    "epoch_ms_to_timestamp",
    "epoch_ntz",
    "format_usd",
    "hours_between",
    "is_falsy_body",
    "is_single_json",
    "json_kind",
    "landing_key",
    "month_start",
    "pair_time",
    "pair_value",
    "parse_document",
    "parse_single_json",
    "safe_ratio",
    "series",
    "elapsed_seconds",
    "time_before_epoch",
    "trim_whitespace",
    "typed_series",
    "week_start",
]
