"""Scalar column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Times are zone-less (``timestamp_ntz``) and every helper
here gives the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-01 00:00:00 as a zone-less timestamp; the origin of epoch times.
EPOCH_NTZ_SQL = "timestamp_ntz'1970-01-01 00:00:00'"

# Layout of a landing file: raw_data/<coin>/<YYYY-MM-DD>.json
LANDING_PREFIX = "raw_data/"
LANDING_SUFFIX = ".json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ_SQL)


def coin_from_file_name(file_name: Column | str) -> Column:
    """Second '/'-separated segment of a landing path, counting from 1.

    ``''`` when the name holds no '/', the whole rest when it holds only one.
    Case and white space are kept as they are.
    """
    return F.split_part(_col(file_name), F.lit("/"), F.lit(2))


def landing_key(symbol: Column | str, fetched_at: Column | str) -> Column:
    """``raw_data/<symbol>/<YYYY-MM-DD>.json`` for the UTC date of a fetch.

    The symbol is used exactly as given, so differently typed symbols land
    under different keys.
    """
    return F.concat(
        F.lit(LANDING_PREFIX),
        _col(symbol),
        F.lit("/"),
        _col(fetched_at).cast("date").cast("string"),
        F.lit(LANDING_SUFFIX),
    )


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch_ntz())


def elapsed_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept.

    Subtracting two zone-less timestamps gives a day-time interval that does
    not depend on the session time zone (``timestamp_diff`` would convert both
    sides to the session zone first).
    """
    return (_col(later) - _col(earlier)).cast("interval second").cast("decimal(38,6)").cast("double")


def time_before_epoch(ts: Column | str) -> Column:
    """``epoch - ts`` as an interval: the earliest timestamp is the greatest, so max() picks it."""
    return epoch_ntz() - _col(ts)


def day_start(ts: Column | str) -> Column:
    """Midnight of the calendar day, as a zone-less timestamp."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def week_start(ts: Column | str) -> Column:
    """Midnight of the Monday on or before the timestamp."""
    return F.trunc(_col(ts).cast("date"), "week").cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """Midnight of the first day of the month."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours as a double, fractions kept."""
    return elapsed_seconds(later, earlier) / F.lit(3600.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in days as a double, fractions kept."""
    return elapsed_seconds(later, earlier) / F.lit(86400.0)


def trim_whitespace(s: Column | str) -> Column:
    """Strip leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def coin_label(coin_id: Column | str) -> Column:
    """Upper-case display label of a coin."""
    return F.upper(_col(coin_id))


def _exact_decimal(amount: Column) -> Column:
    """The exact value of a double between 2^52 and 10^34 in size; a plain cast keeps 17 digits only.

    Dividing by a power of two and taking whole parts lose nothing, so the double is
    cut into parts that fit a bigint.
    """
    size, step = F.abs(amount), float(2**52)
    top = F.floor(size / step / step).cast("double")
    middle = F.floor((size - top * step * step) / step).cast("double")
    low = size - top * step * step - middle * step

    def whole(part: Column) -> Column:
        return part.cast("bigint").cast("decimal(38,0)")

    large = whole(top) * 2**52 * 2**52 + whole(middle) * 2**52 + whole(low)
    return F.when(amount < 0, -large).otherwise(large)


def format_usd(amount: Column | str, decimals: int) -> Column:
    """``$`` and the amount with ',' every three integer digits.

    The double's exact binary value is rounded half to even, so 2.675 shows
    as 2.67 and 2^67 shows all its digits; negatives read ``$-5.00``; NULL stays NULL.
    From 10^34 on, 17 digits are exact.
    """
    value = _col(amount)
    size = F.abs(value)
    # Between 2^40 and 2^52 up to twelve binary places follow the whole part.
    rest = (size - F.floor(size)).cast("decimal(13,12)")
    mixed = F.floor(size).cast("decimal(16,0)") + rest
    text = (
        F.when((size >= 2.0**52) & (size < 1e34), F.format_number(_exact_decimal(value), decimals))
        .when((size >= 2.0**40) & (size < 2.0**52), F.format_number(F.when(value < 0, -mixed).otherwise(mixed), decimals))
        .otherwise(F.format_number(value, decimals))
    )
    return F.concat(F.lit("$"), text)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)
