"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result from the lake's tables registered as
views under their names.  They take independent routes to the answer (plain
window functions and JSON functions) and serve as the tests' yardstick for
the Spark jobs.  NULL ordering is always explicit, because DuckDB sorts NULLs
last by default where Spark sorts them first.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared building blocks

_DAILY_POINTS = """
daily_ranked AS (
  SELECT coin_id, date_trunc('day', date_time) AS daily_date, date_time, price, market_cap, total_volume,
         ingestion_timestamp,
         row_number() OVER (PARTITION BY coin_id, date_trunc('day', date_time)
                            ORDER BY date_time ASC NULLS FIRST, ingestion_timestamp DESC NULLS LAST,
                                     price DESC NULLS LAST, market_cap DESC NULLS LAST,
                                     total_volume DESC NULLS LAST) AS first_rank,
         row_number() OVER (PARTITION BY coin_id, date_trunc('day', date_time)
                            ORDER BY date_time DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
                                     price DESC NULLS LAST, market_cap DESC NULLS LAST,
                                     total_volume DESC NULLS LAST) AS last_rank
  FROM price_history
)"""

_MART = (
    _DAILY_POINTS
    + """,
mart AS (
  SELECT coin_id, daily_date AS date_time, price, market_cap, total_volume,
         avg(price) OVER (PARTITION BY coin_id ORDER BY daily_date ASC NULLS FIRST
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_price_7d
  FROM daily_ranked WHERE first_rank = 1
)"""
)

_RETURNS = (
    _MART
    + """,
rets AS (
  SELECT coin_id, date_time, price,
         lag(price) OVER (PARTITION BY coin_id ORDER BY date_time ASC NULLS FIRST) AS prev_price
  FROM mart
),
daily_returns AS (
  SELECT coin_id, date_time, price, prev_price,
         CASE WHEN prev_price <> 0 THEN price / prev_price - 1 END AS daily_return
  FROM rets
)"""
)

_KPI = (
    _MART
    + """,
kpi_base AS (
  SELECT *, price - lag(price) OVER w AS price_delta, market_cap - lag(market_cap) OVER w AS cap_delta,
         count(*) OVER (PARTITION BY coin_id) AS n_rows,
         row_number() OVER (PARTITION BY coin_id ORDER BY date_time DESC NULLS LAST) AS recency
  FROM mart
  WINDOW w AS (PARTITION BY coin_id ORDER BY date_time ASC NULLS FIRST)
),
kpi AS (
  SELECT coin_id, date_time, price, price_delta, moving_avg_price_7d, market_cap, cap_delta, total_volume
  FROM kpi_base WHERE recency = 1 AND n_rows >= 2
)"""
)

_DEDUP = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, raw_time_stamp
                                 ORDER BY ingestion_timestamp DESC NULLS LAST, price DESC NULLS LAST,
                                          market_cap DESC NULLS LAST, total_volume DESC NULLS LAST,
                                          date_time DESC NULLS LAST) AS rn
    FROM price_history) WHERE rn = 1
)"""


def _pairs(series: str, value: str, alias: str) -> str:
    # One row per element of a RAW document's series; the element's first item
    # is the time (rounded), the second the value.
    return f"""
{alias} AS (
  SELECT r.rid, r.file_name, split_part(r.file_name, '/', 2) AS coin_id, r.ingestion_timestamp,
         CAST(round(TRY_CAST(json_extract_string(e.pair, '$[0]') AS DOUBLE)) AS BIGINT) AS raw_time_stamp,
         CAST(json_extract_string(e.pair, '$[1]') AS DOUBLE) AS {value}
  FROM raw_rows r,
       LATERAL (SELECT unnest(CAST(json_extract(r.raw_data, '$.{series}') AS JSON[])) AS pair) e
  WHERE json_type(r.raw_data, '$.{series}') = 'ARRAY'
)"""


_RAW_ROWS = """
raw_rows AS (
  SELECT row_number() OVER () AS rid, raw_data, file_name, ingestion_timestamp FROM raw_market_data
)"""

_FLAT = _RAW_ROWS + "," + _pairs("prices", "price", "fp") + "," + _pairs("market_caps", "market_cap", "fc") + "," + _pairs(
    "total_volumes", "total_volume", "fv"
)

_ALIGNED = (
    _FLAT
    + """,
aligned AS (
  SELECT p.file_name, p.coin_id, p.raw_time_stamp, p.price, c.market_cap, v.total_volume, p.ingestion_timestamp
  FROM fp p
  LEFT JOIN fc c ON c.rid = p.rid AND c.raw_time_stamp = p.raw_time_stamp
  LEFT JOIN fv v ON v.rid = p.rid AND v.raw_time_stamp = p.raw_time_stamp
),
staged AS (
  SELECT coin_id, make_timestamp(raw_time_stamp * 1000) AS date_time, price, market_cap, total_volume,
         ingestion_timestamp, raw_time_stamp
  FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, raw_time_stamp
                                 ORDER BY ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
                                          price DESC NULLS LAST, market_cap DESC NULLS LAST,
                                          total_volume DESC NULLS LAST) AS rn
    FROM aligned) WHERE rn = 1
)"""
)

_MONEY = "CASE WHEN {x} IS NOT NULL THEN '$' || format('{{:,.{d}f}}', {x}) END"

# ---------------------------------------------------------------- the daily table and serving

DAILY_MARKET_MART_SQL = f"WITH {_MART} SELECT * FROM mart"

DAILY_FIRST_SNAPSHOT_SQL = f"""WITH {_DAILY_POINTS}
SELECT coin_id, daily_date, price, market_cap, total_volume, ingestion_timestamp FROM daily_ranked WHERE first_rank = 1"""

DAILY_CLOSE_SNAPSHOT_SQL = f"""WITH {_DAILY_POINTS}
SELECT coin_id, daily_date, price, market_cap, total_volume, ingestion_timestamp FROM daily_ranked WHERE last_rank = 1"""

KPI_SNAPSHOT_SQL = f"WITH {_KPI} SELECT * FROM kpi"

KPI_DISPLAY_SQL = f"""WITH {_KPI}
SELECT coin_id, upper(coin_id) AS label,
       {_MONEY.format(x="price", d=2)} AS price_text,
       {_MONEY.format(x="price_delta", d=2)} AS price_delta_text,
       {_MONEY.format(x="moving_avg_price_7d", d=2)} AS ma_text,
       {_MONEY.format(x="market_cap", d=0)} AS cap_text,
       {_MONEY.format(x="cap_delta", d=0)} AS cap_delta_text,
       {_MONEY.format(x="total_volume", d=0)} AS volume_text
FROM kpi"""

DISTINCT_COINS_SQL = f"""WITH {_MART}
SELECT coin_id, first_seen,
       CAST(row_number() OVER (ORDER BY first_seen ASC NULLS LAST, coin_id ASC) AS INTEGER) AS position,
       upper(coin_id) AS label
FROM (SELECT coin_id, min(date_time) AS first_seen FROM mart GROUP BY coin_id)"""

COINS_MIN_HISTORY_SQL = f"""WITH {_MART}
SELECT coin_id, count(*) AS daily_rows FROM mart GROUP BY coin_id HAVING count(*) >= 2"""

DELTA_PREVIOUS_ROW_SQL = f"""WITH {_MART}
SELECT *, price - lag(price) OVER w AS price_delta, market_cap - lag(market_cap) OVER w AS cap_delta
FROM mart WINDOW w AS (PARTITION BY coin_id ORDER BY date_time ASC NULLS FIRST)"""

LATEST_TWO_ROWS_SQL = f"""WITH {_MART}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY date_time DESC NULLS LAST) AS INTEGER) AS recency
  FROM mart) WHERE recency <= 2"""

HISTORY_ASCENDING_SQL = f"WITH {_MART} SELECT * FROM mart ORDER BY date_time ASC NULLS FIRST, coin_id ASC"

_ONE_COIN = """, one_coin AS (
  SELECT * FROM mart WHERE coin_id = 'quellarion'
    AND (SELECT count(*) FROM mart WHERE coin_id = 'quellarion') >= 2
)"""

COIN_HISTORY_DESC_SQL = f"WITH {_MART}{_ONE_COIN} SELECT * FROM one_coin ORDER BY date_time DESC NULLS LAST"

SERIES_PRICE_MA_SQL = (
    f"WITH {_MART}{_ONE_COIN} SELECT date_time, price, moving_avg_price_7d FROM one_coin ORDER BY date_time ASC NULLS FIRST"
)

SERIES_MARKET_CAP_SQL = f"WITH {_MART}{_ONE_COIN} SELECT date_time, market_cap FROM one_coin ORDER BY date_time ASC NULLS FIRST"

SERIES_VOLUME_SQL = f"WITH {_MART}{_ONE_COIN} SELECT date_time, total_volume FROM one_coin ORDER BY date_time ASC NULLS FIRST"

# ---------------------------------------------------------------- checks

CHECK_NOT_NULL_SQL = """
SELECT column_name, null_rows, null_rows = 0 AS passed FROM (
  SELECT 'coin_id' AS column_name, count(*) FILTER (WHERE coin_id IS NULL) AS null_rows FROM price_history
  UNION ALL SELECT 'date_time', count(*) FILTER (WHERE date_time IS NULL) FROM price_history
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM price_history)"""

QUALITY_CHECK_SUITE_SQL = f"""WITH {_MART},
checks AS (
  SELECT 'staging' AS model, 'not_null' AS check_name, 'coin_id' AS column_names,
         (SELECT count(*) FROM price_history WHERE coin_id IS NULL) AS failures
  UNION ALL SELECT 'staging', 'not_null', 'date_time', (SELECT count(*) FROM price_history WHERE date_time IS NULL)
  UNION ALL SELECT 'staging', 'not_null', 'price', (SELECT count(*) FROM price_history WHERE price IS NULL)
  UNION ALL SELECT 'mart', 'unique_combination', 'coin_id,date_time',
         (SELECT count(*) FROM (SELECT coin_id, date_time FROM mart GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'mart', 'not_null', 'coin_id', (SELECT count(*) FROM mart WHERE coin_id IS NULL)
  UNION ALL SELECT 'mart', 'not_null', 'date_time', (SELECT count(*) FROM mart WHERE date_time IS NULL)
  UNION ALL SELECT 'mart', 'not_null', 'price', (SELECT count(*) FROM mart WHERE price IS NULL)
  UNION ALL SELECT 'mart', 'not_null', 'moving_avg_price_7d', (SELECT count(*) FROM mart WHERE moving_avg_price_7d IS NULL)
)
SELECT model, check_name, column_names, failures, failures = 0 AS passed FROM checks"""

CHECK_UNIQUE_SQL = """
SELECT file_name AS value, count(*) AS occurrences FROM load_log WHERE file_name IS NOT NULL
GROUP BY file_name HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT status AS value, count(*) AS occurrences FROM load_log
WHERE status IS NOT NULL AND status NOT IN ('LOADED', 'LOAD_FAILED') GROUP BY status"""

CHECK_RELATIONSHIPS_SQL = """
SELECT coin_id AS value, count(*) AS orphan_rows FROM price_history h
WHERE coin_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coin_requests r WHERE r.symbol = h.coin_id)
GROUP BY coin_id"""

# ---------------------------------------------------------------- analytics

DAILY_RETURNS_SQL = f"WITH {_RETURNS} SELECT * FROM daily_returns"

ROLLING_VOLATILITY_30_SQL = f"""WITH {_RETURNS}
SELECT coin_id, date_time,
       stddev_samp(daily_return) OVER w AS volatility_30,
       count(daily_return) OVER w AS returns_used
FROM daily_returns
WINDOW w AS (PARTITION BY coin_id ORDER BY date_time ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

PRICE_JUMPS_SQL = f"""WITH {_RETURNS}
SELECT coin_id, date_time, prev_price, price, daily_return FROM daily_returns
WHERE daily_return > 1 OR daily_return < -0.5"""

MAX_DRAWDOWN_SQL = f"""WITH {_MART},
dd AS (
  SELECT coin_id, date_time,
         max(price) OVER (PARTITION BY coin_id ORDER BY date_time ASC NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_price, price
  FROM mart WHERE price IS NOT NULL AND price > 0
)
SELECT coin_id, max_drawdown, trough_date, peak_price FROM (
  SELECT coin_id, 1 - price / peak_price AS max_drawdown, date_time AS trough_date, peak_price,
         row_number() OVER (PARTITION BY coin_id ORDER BY 1 - price / peak_price DESC, date_time ASC) AS rn
  FROM dd) WHERE rn = 1"""

MONTHLY_SUMMARY_SQL = f"""WITH {_MART},
m AS (
  SELECT *, date_trunc('month', date_time) AS month_start,
         first_value(price) OVER (PARTITION BY coin_id, date_trunc('month', date_time) ORDER BY date_time ASC NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_price,
         first_value(price) OVER (PARTITION BY coin_id, date_trunc('month', date_time) ORDER BY date_time DESC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_price
  FROM mart
)
SELECT coin_id, month_start, any_value(first_price) AS first_price, any_value(last_price) AS last_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, count(*) AS days
FROM m GROUP BY coin_id, month_start"""

_OHLC = f"""WITH {_DEDUP},
pts AS (SELECT *, {{period}} AS period FROM dedup),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY coin_id, period ORDER BY date_time ASC NULLS FIRST,
       ingestion_timestamp DESC NULLS LAST, price DESC NULLS LAST, market_cap DESC NULLS LAST,
       total_volume DESC NULLS LAST) AS o_rank,
    row_number() OVER (PARTITION BY coin_id, period ORDER BY date_time DESC NULLS LAST,
       ingestion_timestamp DESC NULLS LAST, price DESC NULLS LAST, market_cap DESC NULLS LAST,
       total_volume DESC NULLS LAST) AS c_rank
  FROM pts
)"""

DAILY_OHLC_SQL = (
    _OHLC.format(period="date_trunc('day', date_time)")
    + """
SELECT coin_id, period AS day,
       max(price) FILTER (WHERE o_rank = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (WHERE c_rank = 1) AS close, count(*) AS points,
       count(*) FILTER (WHERE price IS NULL) AS null_prices
FROM ranked GROUP BY coin_id, period"""
)

WEEKLY_OHLC_SQL = (
    _OHLC.format(period="date_trunc('week', date_time)")
    + """
SELECT coin_id, period AS week_start,
       max(price) FILTER (WHERE o_rank = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (WHERE c_rank = 1) AS close,
       count(DISTINCT CAST(date_time AS DATE)) AS days
FROM ranked GROUP BY coin_id, period"""
)

MISSING_DAYS_REPORT_SQL = f"""WITH {_MART},
nxt AS (
  SELECT coin_id, date_time AS cur, lead(date_time) OVER (PARTITION BY coin_id ORDER BY date_time) AS nx
  FROM mart WHERE date_time IS NOT NULL
)
SELECT coin_id, cur + INTERVAL 1 DAY AS gap_start, nx - INTERVAL 1 DAY AS gap_end,
       CAST(date_diff('day', CAST(cur AS DATE), CAST(nx AS DATE)) - 1 AS BIGINT) AS days_missing
FROM nxt WHERE date_diff('day', CAST(cur AS DATE), CAST(nx AS DATE)) > 1"""

MARKET_CAP_RANK_DAILY_SQL = f"""WITH {_MART}
SELECT date_time, coin_id, market_cap,
       CAST(rank() OVER (PARTITION BY date_time ORDER BY market_cap DESC) AS INTEGER) AS cap_rank
FROM mart WHERE market_cap IS NOT NULL"""

MARKET_DOMINANCE_DAILY_SQL = f"""WITH {_MART}
SELECT date_time, coin_id, market_cap, total_cap,
       CASE WHEN total_cap <> 0 THEN market_cap / total_cap END AS dominance
FROM (SELECT *, sum(market_cap) OVER (PARTITION BY date_time) AS total_cap FROM mart WHERE market_cap IS NOT NULL)"""

TOP_MOVERS_LATEST_SQL = f"""WITH {_KPI},
movers AS (
  SELECT coin_id, date_time, price, price_delta / (price - price_delta) * 100 AS change_pct
  FROM kpi WHERE price_delta IS NOT NULL AND price - price_delta <> 0
)
SELECT 'gainer' AS direction, CAST(row_number() OVER (ORDER BY change_pct DESC, coin_id ASC) AS INTEGER) AS position,
       coin_id, date_time, price, change_pct
FROM movers QUALIFY position <= 10
UNION ALL
SELECT 'loser', CAST(row_number() OVER (ORDER BY change_pct ASC, coin_id ASC) AS INTEGER),
       coin_id, date_time, price, change_pct
FROM movers QUALIFY row_number() OVER (ORDER BY change_pct ASC, coin_id ASC) <= 10"""

HOT_COIN_CORRELATION_SQL = f"""WITH {_RETURNS},
hot AS (SELECT date_time, daily_return AS r FROM daily_returns WHERE coin_id = 'quellarion' AND daily_return IS NOT NULL),
pairs AS (
  SELECT d.coin_id, d.daily_return AS x, h.r AS y FROM daily_returns d JOIN hot h USING (date_time)
  WHERE d.coin_id <> 'quellarion' AND d.daily_return IS NOT NULL
)
SELECT coin_id, count(*) AS common_days,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY coin_id HAVING count(*) >= 10"""

STALE_COINS_SQL = """
WITH m AS (SELECT max(date_time) AS max_all FROM price_history WHERE date_time IS NOT NULL),
c AS (SELECT coin_id, max(date_time) AS last_seen, max(ingestion_timestamp) AS last_ingested
      FROM price_history WHERE date_time IS NOT NULL GROUP BY coin_id)
SELECT coin_id, last_seen, last_ingested,
       epoch_us(max_all) / 86400e6 - epoch_us(last_seen) / 86400e6 AS days_behind
FROM c, m WHERE last_seen < max_all - INTERVAL 72 HOUR"""

FORWARD_FILLED_DAILY_SQL = f"""WITH {_MART},
d AS (SELECT * FROM mart WHERE date_time IS NOT NULL),
span AS (SELECT coin_id, min(date_time) AS lo, max(date_time) AS hi FROM d GROUP BY coin_id),
cal AS (SELECT coin_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day FROM span),
j AS (
  SELECT cal.coin_id, cal.day, d.date_time AS src FROM cal LEFT JOIN d ON d.coin_id = cal.coin_id AND d.date_time = cal.day
),
f AS (
  SELECT coin_id, day, src IS NULL AS filled,
         max(src) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source_date
  FROM j
)
SELECT f.coin_id, f.day, d.price, d.market_cap, d.total_volume, f.filled, f.source_date
FROM f JOIN d ON d.coin_id = f.coin_id AND d.date_time = f.source_date"""

# ---------------------------------------------------------------- history audits

STAGING_FRESHNESS_SQL = """
SELECT coin_id, max(date_time) AS last_event, max(ingestion_timestamp) AS last_ingested, count(*) AS rows,
       (epoch_us((SELECT max(ingestion_timestamp) FROM price_history)) - epoch_us(max(ingestion_timestamp))) / 3600e6
         AS ingest_lag_hours
FROM price_history GROUP BY coin_id"""

LATE_ARRIVALS_SQL = """
SELECT coin_id, raw_time_stamp, date_time, ingestion_timestamp,
       (epoch_us(ingestion_timestamp) - epoch_us(date_time)) / 3600e6 AS lag_hours
FROM price_history
WHERE date_time IS NOT NULL AND (epoch_us(ingestion_timestamp) - epoch_us(date_time)) / 3600e6 > 48"""

LOAD_LOG_SUMMARY_SQL = """
SELECT date_trunc('day', loaded_at) AS day, count(*) AS entries,
       count(*) FILTER (WHERE status = 'LOADED') AS loaded,
       count(*) FILTER (WHERE status = 'LOAD_FAILED') AS failed,
       count(*) FILTER (WHERE status = 'PARTIALLY_LOADED') AS partial,
       count(DISTINCT file_name) AS distinct_files, sum(rows_loaded) AS rows_loaded
FROM load_log GROUP BY 1"""

HISTORY_HIGH_WATERMARK_SQL = """
SELECT coalesce(max(ingestion_timestamp), TIMESTAMP '1970-01-01 00:00:00') AS high_watermark FROM price_history"""

DEDUP_HISTORY_KEYS_SQL = f"""WITH {_DEDUP}
SELECT coin_id, date_time, price, market_cap, total_volume, ingestion_timestamp, raw_time_stamp FROM dedup"""

# ---------------------------------------------------------------- requests and responses

_USABLE = """http_status = 200 AND body IS NOT NULL
  AND trim(body, E' \\t\\n\\r') NOT IN ('', 'null', '{}', '[]', '""', '0', 'false')
  AND NOT regexp_full_match(trim(body, E' \\t\\n\\r'), '\\{\\s*\\}|\\[\\s*\\]')"""

FILTER_EMPTY_RESPONSES_SQL = f"SELECT response_id, symbol, fetched_at, body FROM api_responses WHERE {_USABLE}"

LANDING_KEYS_SQL = """
SELECT response_id, 'raw_data/' || symbol || '/' || strftime(fetched_at, '%Y-%m-%d') || '.json' AS landing_key
FROM api_responses WHERE http_status = 200"""

LAND_API_RESPONSES_SQL = f"""
SELECT file_name, response_id, fetched_at, content FROM (
  SELECT 'raw_data/' || symbol || '/' || strftime(fetched_at, '%Y-%m-%d') || '.json' AS file_name,
         response_id, fetched_at, body AS content,
         row_number() OVER (PARTITION BY 'raw_data/' || symbol || '/' || strftime(fetched_at, '%Y-%m-%d') || '.json'
                            ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM api_responses WHERE {_USABLE}) WHERE rn = 1"""

FETCH_FAILURES_REPORT_SQL = f"""
SELECT symbol, count(*) AS attempts,
       count(*) FILTER (WHERE {_USABLE}) AS successes,
       count(*) FILTER (WHERE http_status = 200 AND NOT ({_USABLE})) AS empty,
       count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       count(*) FILTER (WHERE http_status = 404) AS not_found,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE http_status IS NULL) AS transport_error,
       max(fetched_at) FILTER (WHERE {_USABLE}) AS last_success_at
FROM api_responses GROUP BY symbol"""

NORMALIZE_REQUESTS_SQL = """
SELECT coin, request_id, coalesce(lower(vs_currency), 'usd') AS vs_currency, coalesce(interval, 'daily') AS interval,
       coalesce(days, 100) AS days
FROM (
  SELECT lower(trim(symbol, E' \\t\\n\\r')) AS coin, *,
         row_number() OVER (PARTITION BY lower(trim(symbol, E' \\t\\n\\r'))
                            ORDER BY added_at DESC NULLS LAST, request_id DESC) AS rn
  FROM coin_requests) WHERE rn = 1"""

FILES_TO_LOAD_SQL = """
WITH f AS (SELECT file_name, sha256(content) AS content_sha256 FROM landing_files),
ok AS (SELECT DISTINCT file_name, content_sha256 FROM load_log WHERE status = 'LOADED')
SELECT f.file_name, f.content_sha256,
       CASE WHEN EXISTS (SELECT 1 FROM ok WHERE ok.file_name = f.file_name) THEN 'changed' ELSE 'new' END AS reason
FROM f WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.file_name = f.file_name AND ok.content_sha256 = f.content_sha256)"""

# ---------------------------------------------------------------- RAW documents

FLATTEN_PRICES_SQL = f"WITH {_FLAT} SELECT file_name, coin_id, raw_time_stamp, price, ingestion_timestamp FROM fp"

FLATTEN_MARKET_CAPS_SQL = f"WITH {_FLAT} SELECT file_name, coin_id, raw_time_stamp, market_cap FROM fc"

FLATTEN_VOLUMES_SQL = f"WITH {_FLAT} SELECT file_name, coin_id, raw_time_stamp, total_volume FROM fv"

ALIGN_SERIES_SQL = f"WITH {_ALIGNED} SELECT * FROM aligned"

STAGE_PRICES_FULL_SQL = f"WITH {_ALIGNED} SELECT * FROM staged"

COIN_FROM_FILE_NAME_SQL = "SELECT DISTINCT file_name, split_part(file_name, '/', 2) AS coin_id FROM raw_market_data"

CHECK_UNIQUE_COMBINATION_SQL = f"""WITH {_FLAT}
SELECT coin_id, make_timestamp(raw_time_stamp * 1000) AS date_time, count(*) AS occurrences
FROM fp GROUP BY ALL HAVING count(*) > 1"""

RAW_SINCE_WATERMARK_SQL = """
SELECT raw_data, file_name, ingestion_timestamp FROM raw_market_data
WHERE ingestion_timestamp > (SELECT coalesce(max(ingestion_timestamp), TIMESTAMP '1970-01-01') FROM price_history)"""

STAGE_PRICES_INCREMENTAL_SQL = (
    "WITH "
    + _ALIGNED.replace(
        "SELECT row_number() OVER () AS rid, raw_data, file_name, ingestion_timestamp FROM raw_market_data",
        "SELECT row_number() OVER () AS rid, raw_data, file_name, ingestion_timestamp FROM raw_market_data "
        "WHERE ingestion_timestamp > (SELECT coalesce(max(ingestion_timestamp), TIMESTAMP '1970-01-01') "
        "FROM price_history)",
    )
    + """
SELECT h.* FROM price_history h
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.coin_id = h.coin_id AND s.raw_time_stamp = h.raw_time_stamp)
UNION ALL SELECT * FROM staged"""
)

REVISION_AUDIT_SQL = f"""WITH {_FLAT},
w AS (
  SELECT coin_id, raw_time_stamp, price,
         row_number() OVER (PARTITION BY coin_id, raw_time_stamp
                            ORDER BY ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
                                     price DESC NULLS LAST) AS rn
  FROM fp
)
SELECT fp.coin_id, fp.raw_time_stamp, count(*) AS versions, count(DISTINCT fp.price) AS distinct_prices,
       min(fp.price) AS min_price, max(fp.price) AS max_price, any_value(w.price) AS latest_price,
       min(fp.ingestion_timestamp) AS first_ingested, max(fp.ingestion_timestamp) AS last_ingested
FROM fp JOIN w ON w.coin_id IS NOT DISTINCT FROM fp.coin_id AND w.raw_time_stamp IS NOT DISTINCT FROM fp.raw_time_stamp
            AND w.rn = 1
GROUP BY fp.coin_id, fp.raw_time_stamp HAVING count(DISTINCT fp.price) >= 2"""

SERIES_COVERAGE_SQL = f"""WITH {_FLAT},
cov AS (
  SELECT r.rid, r.file_name, r.ingestion_timestamp,
    CAST(coalesce(CASE WHEN json_type(r.raw_data, '$.prices') = 'ARRAY' THEN json_array_length(r.raw_data, '$.prices') END, 0) AS INTEGER) AS n_prices,
    CAST(coalesce(CASE WHEN json_type(r.raw_data, '$.market_caps') = 'ARRAY' THEN json_array_length(r.raw_data, '$.market_caps') END, 0) AS INTEGER) AS n_caps,
    CAST(coalesce(CASE WHEN json_type(r.raw_data, '$.total_volumes') = 'ARRAY' THEN json_array_length(r.raw_data, '$.total_volumes') END, 0) AS INTEGER) AS n_volumes
  FROM raw_rows r
)
SELECT cov.file_name, cov.ingestion_timestamp, n_prices, n_caps, n_volumes,
  CAST((SELECT count(*) FROM fp WHERE fp.rid = cov.rid AND NOT EXISTS
        (SELECT 1 FROM fc WHERE fc.rid = fp.rid AND fc.raw_time_stamp = fp.raw_time_stamp)) AS INTEGER) AS prices_without_cap,
  CAST((SELECT count(*) FROM fp WHERE fp.rid = cov.rid AND NOT EXISTS
        (SELECT 1 FROM fv WHERE fv.rid = fp.rid AND fv.raw_time_stamp = fp.raw_time_stamp)) AS INTEGER) AS prices_without_volume,
  CAST((SELECT count(*) FROM fp WHERE fp.rid = cov.rid AND fp.price IS NULL) AS INTEGER) AS null_prices
FROM cov"""

ODD_FILE_NAMES_SQL = """
SELECT file_name, split_part(file_name, '/', 2) AS coin_id, count(*) AS rows FROM raw_market_data
GROUP BY file_name
HAVING NOT coalesce(regexp_full_match(file_name, 'raw_data/[a-z0-9-]+/[0-9]{4}-[0-9]{2}-[0-9]{2}[.]json')
                    AND try_strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') IS NOT NULL,
                    false)"""


MARKET_INDEX_DAILY_SQL = f"""WITH {_MART},
moves AS (
  SELECT date_time, CASE WHEN lag(price) OVER w <> 0 THEN price / lag(price) OVER w - 1 END AS r, lag(market_cap) OVER w AS cap
  FROM mart WINDOW w AS (PARTITION BY coin_id ORDER BY date_time ASC NULLS FIRST)
),
days AS (
  SELECT date_time, count(*) FILTER (r IS NOT NULL AND cap > 0) AS used,
         sum(r * cap) FILTER (cap > 0) / sum(cap) FILTER (r IS NOT NULL AND cap > 0) AS ret,
         date_time > min(date_time) OVER () AS later
  FROM moves WHERE date_time IS NOT NULL GROUP BY date_time
)
SELECT date_time, CASE WHEN later THEN used ELSE 0 END AS coins_used, CASE WHEN later THEN ret END AS index_return,
       100 * product(CASE WHEN later AND ret IS NOT NULL THEN 1 + ret ELSE 1 END) OVER (ORDER BY date_time) AS index_level
FROM days"""

PRICE_OUTLIERS_SQL = f"""WITH {_MART},
spread AS (
  SELECT coin_id, date_time, price, moving_avg_price_7d, list(price) OVER w AS prices
  FROM mart WINDOW w AS (PARTITION BY coin_id ORDER BY date_time ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
measured AS (
  SELECT * EXCLUDE (prices), list_stddev_samp(prices) AS rolling_std, list_min(prices) < list_max(prices) AS varies FROM spread
)
SELECT coin_id, date_time, price, moving_avg_price_7d, rolling_std, (price - moving_avg_price_7d) / rolling_std AS deviations
FROM measured WHERE varies AND abs(price - moving_avg_price_7d) > 2 * rolling_std"""

COIN_SYMBOL_CONFLICTS_SQL = f"""WITH kept AS ({NORMALIZE_REQUESTS_SQL}),
settled AS (
  SELECT lower(trim(symbol, E' \\t\\n\\r')) AS coin, request_id, symbol, coalesce(lower(vs_currency), 'usd') AS vs_currency,
         coalesce(interval, 'daily') AS interval, coalesce(days, 100) AS days
  FROM coin_requests
),
coins AS (
  SELECT coin, count(DISTINCT symbol) AS spellings, count(DISTINCT (vs_currency, interval, days)) > 1 AS settings_differ
  FROM settled GROUP BY coin HAVING count(*) > 1
)
SELECT s.*, spellings, settings_differ, s.request_id IN (SELECT request_id FROM kept) AS kept
FROM settled s JOIN coins USING (coin)"""

PRICE_VERSION_HISTORY_SQL = f"""WITH {_ALIGNED},
versions AS (
  SELECT *, (coalesce(price::VARCHAR, '-'), coalesce(market_cap::VARCHAR, '-'), coalesce(total_volume::VARCHAR, '-')) AS now
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_id, raw_time_stamp, ingestion_timestamp
                                     ORDER BY file_name DESC NULLS LAST, price DESC NULLS LAST, market_cap DESC NULLS LAST,
                                              total_volume DESC NULLS LAST) AS rn FROM aligned)
  WHERE rn = 1
),
marked AS (
  SELECT *, lag(now) OVER (PARTITION BY coin_id, raw_time_stamp ORDER BY ingestion_timestamp) AS before FROM versions
)
SELECT coin_id, raw_time_stamp, price, market_cap, total_volume, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER (PARTITION BY coin_id, raw_time_stamp ORDER BY ingestion_timestamp) AS valid_to
FROM marked WHERE before IS NULL OR now <> before"""

_RAW_SELECT = "SELECT row_number() OVER () AS rid, raw_data, file_name, ingestion_timestamp FROM raw_market_data"

RECONCILE_RAW_STAGING_SQL = (
    "WITH "
    + _ALIGNED.replace(
        _RAW_SELECT, f"{_RAW_SELECT} WHERE ingestion_timestamp <= (SELECT max(ingestion_timestamp) FROM price_history)"
    )
    + f""",{_DEDUP}
SELECT coin_id, count(r.price_row) AS raw_points, count(s.price_row) AS staged_points,
       count(*) FILTER (s.price_row IS NULL) AS missing_in_staging, count(*) FILTER (r.price_row IS NULL) AS only_in_staging,
       count(*) FILTER (r.price_row IS NOT NULL AND s.price_row IS NOT NULL AND r.price IS DISTINCT FROM s.price) AS price_differs
FROM (SELECT coin_id, raw_time_stamp, price, 1 AS price_row FROM staged WHERE raw_time_stamp IS NOT NULL) r
FULL JOIN (SELECT coin_id, raw_time_stamp, price, 1 AS price_row FROM dedup WHERE raw_time_stamp IS NOT NULL) s
  USING (coin_id, raw_time_stamp)
GROUP BY coin_id"""
)

MART_CHANGES_AFTER_LOAD_SQL = f"""WITH before AS ({DAILY_MARKET_MART_SQL}),
loaded AS ({STAGE_PRICES_INCREMENTAL_SQL}),
after AS ({DAILY_MARKET_MART_SQL.replace("FROM price_history", "FROM loaded")}),
both_sides AS (
  SELECT coalesce(b.coin_id, a.coin_id) AS coin_id, coalesce(b.date_time, a.date_time) AS date_time,
         CASE WHEN b.coin_id IS NULL THEN 'added' WHEN a.coin_id IS NULL THEN 'removed'
              WHEN (a.price, a.market_cap, a.total_volume) IS DISTINCT FROM (b.price, b.market_cap, b.total_volume) THEN 'values'
              WHEN (a.moving_avg_price_7d IS NULL) <> (b.moving_avg_price_7d IS NULL)
                OR abs(a.moving_avg_price_7d - b.moving_avg_price_7d) > 1e-9 * abs(b.moving_avg_price_7d) THEN 'average'
         END AS change,
         b.price AS old_price, a.price AS new_price, b.moving_avg_price_7d AS old_moving_avg,
         a.moving_avg_price_7d AS new_moving_avg
  FROM before b FULL JOIN after a ON a.coin_id = b.coin_id AND a.date_time IS NOT DISTINCT FROM b.date_time
)
SELECT * FROM both_sides WHERE change IS NOT NULL"""

SCAN_LAYER_TABLE_SQL = f"""
SELECT 'RAW' AS layer, 'raw_market_data' AS table_name, count(*) AS row_count FROM raw_market_data
UNION ALL SELECT 'STAGING', 'price_history', count(*) FROM price_history
UNION ALL SELECT 'marts', 'daily_market', count(*) FROM ({DAILY_MARKET_MART_SQL})"""

REFRESH_DASHBOARD_SQL = f"""WITH {_KPI},
coins AS (SELECT coin_id, min(date_time) AS first_seen, count(*) AS daily_rows FROM mart GROUP BY coin_id)
SELECT c.coin_id, CAST(row_number() OVER (ORDER BY first_seen ASC NULLS LAST, c.coin_id) AS INTEGER) AS position,
       upper(c.coin_id) AS label, daily_rows, daily_rows >= 2 AS shown, k.* EXCLUDE (coin_id)
FROM coins c LEFT JOIN kpi k ON k.coin_id = c.coin_id"""


POINT_IN_TIME_PRICES_SQL = f"""WITH versions AS ({PRICE_VERSION_HISTORY_SQL}),
lookups AS (SELECT DISTINCT coin_id, raw_time_stamp, ingestion_timestamp AS as_of FROM price_history)
SELECT l.*, v.coin_id IS NOT NULL AS known, v.price, v.market_cap, v.total_volume, v.valid_from,
       (SELECT count(*) FROM versions n
        WHERE n.coin_id = l.coin_id AND n.raw_time_stamp = l.raw_time_stamp AND n.valid_from > l.as_of) AS later_versions
FROM lookups l LEFT JOIN versions v
  ON v.coin_id = l.coin_id AND v.raw_time_stamp = l.raw_time_stamp AND v.valid_from <= l.as_of
     AND (v.valid_to > l.as_of OR v.valid_to IS NULL)"""

PUBLISH_CHECKED_MART_SQL = f"""WITH merged AS ({STAGE_PRICES_INCREMENTAL_SQL}),
passed AS (SELECT * FROM merged WHERE coin_id IS NOT NULL AND date_time IS NOT NULL AND price IS NOT NULL),
published AS ({DAILY_MARKET_MART_SQL.replace("FROM price_history", "FROM passed")})
SELECT * FROM published"""

PLAN_BACKFILL_SQL = f"""WITH requested AS ({NORMALIZE_REQUESTS_SQL}), daily AS ({DAILY_MARKET_MART_SQL}),
last AS (SELECT max(ingestion_timestamp)::DATE AS today FROM price_history),
days AS (
  SELECT coin, request_id, vs_currency, interval, today, unnest(generate_series(today - (days - 1), today, INTERVAL 1 DAY))::DATE AS day
  FROM requested, last WHERE days >= 1
)
SELECT coin, request_id, vs_currency, interval, (any_value(today) - min(day) + 1)::INTEGER AS fetch_days, count(*) AS missing_days
FROM days WHERE NOT EXISTS (SELECT 1 FROM daily WHERE coin_id = coin AND date_time::DATE = day)
GROUP BY coin, request_id, vs_currency, interval"""


def _latest_by_coin(name: str, time: str, table: str) -> str:
    coin = f"lower(trim({name}, E' \\t\\n\\r'))"
    return f"(SELECT {coin} AS coin, max({time}) AS at FROM {table} GROUP BY 1)"


TRACE_REQUESTS_TO_MART_SQL = f"""WITH requested AS ({NORMALIZE_REQUESTS_SQL}), answered AS ({FILTER_EMPTY_RESPONSES_SQL}),
traced AS (
  SELECT coin, f.at AS fetched_at, l.at AS landed_at, g.at AS loaded_at, r.at AS raw_at, s.at AS staged_at, d.at AS last_day
  FROM requested
  LEFT JOIN {_latest_by_coin("symbol", "fetched_at", "answered")} f USING (coin)
  LEFT JOIN {_latest_by_coin("split_part(file_name, '/', 2)", "modified_at", "landing_files")} l USING (coin)
  LEFT JOIN {_latest_by_coin("split_part(file_name, '/', 2)", "loaded_at", "load_log WHERE status = 'LOADED'")} g USING (coin)
  LEFT JOIN {_latest_by_coin("split_part(file_name, '/', 2)", "ingestion_timestamp", "raw_market_data")} r USING (coin)
  LEFT JOIN {_latest_by_coin("coin_id", "ingestion_timestamp", "price_history")} s USING (coin)
  LEFT JOIN {_latest_by_coin("coin_id", "date_trunc('day', date_time)", "price_history")} d USING (coin)
)
SELECT *, CASE WHEN fetched_at IS NULL THEN 'fetched_at' WHEN landed_at IS NULL THEN 'landed_at'
               WHEN loaded_at IS NULL THEN 'loaded_at' WHEN raw_at IS NULL THEN 'raw_at'
               WHEN staged_at IS NULL THEN 'staged_at' WHEN last_day IS NULL THEN 'last_day' END AS missing_stage
FROM traced"""


STREAM_UNLOADED_FILES_SQL = """
WITH log AS (SELECT file_name, content_sha256, status = 'LOADED' AS loaded, loaded_at FROM load_log),
files AS (
  SELECT f.file_name, modified_at AS landed_at,
         (SELECT min(loaded_at) FROM log l WHERE l.file_name = f.file_name AND l.content_sha256 = sha256(f.content) AND loaded) AS loaded_at,
         (SELECT count(*) FROM log l WHERE l.file_name = f.file_name AND l.content_sha256 = sha256(f.content) AND NOT loaded) AS failed_attempts
  FROM landing_files f
)
SELECT * FROM files
WHERE landed_at + INTERVAL 24 HOUR <= (SELECT max(loaded_at) FROM load_log)
  AND (loaded_at IS NULL OR loaded_at > landed_at + INTERVAL 24 HOUR)"""

STREAM_SILENCE_ALERTS_SQL = """
WITH points AS (SELECT DISTINCT coin_id, date_time FROM price_history WHERE date_time IS NOT NULL),
steps AS (SELECT coin_id, date_time AS last_seen, lead(date_time) OVER (PARTITION BY coin_id ORDER BY date_time) AS resumed_at FROM points)
SELECT coin_id, last_seen, last_seen + INTERVAL 72 HOUR AS alert_at, resumed_at FROM steps
WHERE coalesce(resumed_at, (SELECT max(date_time) FROM points)) > last_seen + INTERVAL 72 HOUR"""

COMPACT_LANDING_DAYS_SQL = r"""
WITH named AS (
  SELECT *, try_cast(nullif(regexp_extract(file_name, '^raw_data/[^/]+/(\d{4}-\d{2}-\d{2})\.json$', 1), '') AS DATE)::TIMESTAMP AS day FROM landing_files
)
SELECT file_name, content, modified_at, size_bytes, day, coalesce(day < (SELECT max(day) FROM named), false) AS packed FROM named"""


def reference_sql_by_job() -> dict[str, str]:
    """Job name to reference SQL, for every constant in this module named ``<JOB>_SQL``."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
            out[name[: -len("_SQL")].lower()] = value
    return out
