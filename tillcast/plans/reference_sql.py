"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result over the input tables registered as
views under their own names (``log_lines``, ``log_files``, ``ledger_entries``,
``stores``, ``forecast_requests``). Tests run them with DuckDB and compare
with the Spark jobs; they are written independently of the Spark code, as
plain set-based SQL.
"""

from __future__ import annotations

# Unicode white space code points (what Python's str.isspace accepts).
_WS_CODES = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
_WS = "(" + "||".join(f"chr({c})" for c in _WS_CODES) + ")"
_WS_CLASS = "[" + "".join(f"\\x{{{c:X}}}" for c in _WS_CODES) + "]"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _strict_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND CAST(split_part({x}, '/', 3) AS INTEGER) BETWEEN 1678 AND 2261 "
        f"THEN TRY_CAST(split_part({x}, '/', 3) || '-' || lpad(split_part({x}, '/', 2), 2, '0') || '-' "
        f"|| lpad(split_part({x}, '/', 1), 2, '0') AS DATE) END"
    )


def _amount(x: str) -> str:
    s = _strip(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN "
        f"(CASE WHEN regexp_extract({s}, '^[+-]?([0-9]*)', 1) = '' THEN 0 "
        f"ELSE TRY_CAST(regexp_extract({s}, '^[+-]?([0-9]*)', 1) AS BIGINT) "
        f"* (CASE WHEN starts_with({s}, '-') THEN -1 ELSE 1 END) END) "
        f"WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN "
        f"(CASE WHEN abs(trunc(TRY_CAST({s} AS DOUBLE))) < 9.2e18 "
        f"THEN CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END) END, 0)"
    )


def _unsigned(x: str) -> str:
    return f"regexp_replace({_strip(x)}, '^-{_WS_CLASS}*', '')"


def _lenient_date(x: str) -> str:
    s = _strip(x)
    iso = f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    isodt = f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?')"
    us = f"regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    d = (
        f"CASE WHEN {iso} THEN TRY_CAST({s} AS DATE) "
        f"WHEN {isodt} THEN CAST(TRY_STRPTIME(substr({s}, 1, 10) || ' ' || substr({s}, 12, 8), '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN {us} THEN TRY_CAST(split_part({s}, '/', 3) || '-' || lpad(split_part({s}, '/', 1), 2, '0') || '-' "
        f"|| lpad(split_part({s}, '/', 2), 2, '0') AS DATE) END"
    )
    return f"(CASE WHEN ({d}) BETWEEN DATE '1678-01-01' AND DATE '2261-12-31' THEN ({d}) END)"


_SCAN = "SELECT path, line_no, line FROM log_lines WHERE lower(path) LIKE '%.txt'"
_CLEAN = (
    f"SELECT path, line_no, replace({_strip('replace(replace(line, chr(26), ' + chr(39) * 2 + '), chr(65533), ' + chr(39) * 2 + ')')}, '\"', '') AS clean "
    f"FROM ({_SCAN})"
)
_LEDGER = (
    "SELECT path, line_no, "
    + ", ".join(f"{_strip(f'p[{i + 1}]')} AS {n}" for i, n in [(1, "store"), (2, "sku"), (0, "date_raw"), (4, "value_raw")])
    + f" FROM (SELECT path, line_no, string_split(clean, ',') AS p FROM ({_CLEAN}) WHERE clean <> '') WHERE len(p) >= 5"
)
_DENSE_KEYED = """
WITH recs AS (SELECT {keys_sel}, {ds} AS ds, {y} AS y FROM ({src})),
tot AS (SELECT {keys}, ds, sum(y) AS y FROM recs WHERE ds IS NOT NULL GROUP BY ALL),
span AS (SELECT {keys}, min(ds) AS lo, max(ds) AS hi FROM tot GROUP BY ALL),
days AS (SELECT {keys}, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM span)
SELECT {keys_days}, d.ds, CAST(coalesce(t.y, 0) AS BIGINT) AS y
FROM days d LEFT JOIN tot t ON {join} AND d.ds = t.ds
"""


def _dense(keys: list[str], src: str = _LEDGER, key_exprs: dict | None = None) -> str:
    key_exprs = key_exprs or {}
    return _DENSE_KEYED.format(
        keys_sel=", ".join(f"{key_exprs.get(k, k)} AS {k}" for k in keys),
        keys=", ".join(keys),
        keys_days=", ".join(f"d.{k}" for k in keys),
        join=" AND ".join(f"d.{k} IS NOT DISTINCT FROM t.{k}" for k in keys),
        ds=_strict_date("date_raw"),
        y=_amount(_unsigned("value_raw")),
        src=src,
    )


DENSE = _dense(["store", "sku"])
SIGNED = (
    f"SELECT store, sku, ds, CAST(sum(y) AS BIGINT) AS y FROM (SELECT store, sku, {_lenient_date('date_raw')} AS ds, "
    f"{_amount('value_raw')} AS y FROM ({_LEDGER})) WHERE ds IS NOT NULL GROUP BY ALL"
)

SCAN_TEXT_TREE_SQL = _SCAN
CLEAN_LINES_SQL = f"SELECT * FROM ({_CLEAN}) WHERE clean <> ''"
INGEST_LOG_TREE_SQL = _LEDGER
PARSE_DATE_STRICT_SQL = f"SELECT path, line_no, {_strict_date('date_raw')} AS ds FROM ({_LEDGER})"
COERCE_AMOUNT_SQL = f"SELECT path, line_no, {_amount('value_raw')} AS y FROM ({_LEDGER})"
STRIP_SIGN_SQL = f"SELECT path, line_no, {_unsigned('value_raw')} AS value_unsigned FROM ({_LEDGER})"
DENSE_DAILY_SERIES_SQL = DENSE
SIGNED_DAILY_TOTALS_SQL = SIGNED
STORE_DAILY_SERIES_SQL = _dense(["store"])
REGION_DAILY_SERIES_SQL = _dense(
    ["region"], src=f"SELECT l.*, s.region FROM ({_LEDGER}) l LEFT JOIN stores s ON l.store = s.store"
)
FILL_CALENDAR_SQL = f"""
WITH tot AS ({SIGNED}),
span AS (SELECT store, sku, min(ds) lo, max(ds) hi FROM tot GROUP BY ALL),
days AS (SELECT store, sku, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM span)
SELECT d.store, d.sku, d.ds, CAST(coalesce(t.y, 0) AS BIGINT) AS y FROM days d
LEFT JOIN tot t ON d.store = t.store AND d.sku = t.sku AND d.ds = t.ds
"""
CALENDAR_PARTS_SQL = f"""SELECT store, sku, ds, CAST(day(ds) AS INT) AS day, CAST(day(ds) AS INT) AS day_of_month,
CAST(dayofyear(ds) AS INT) AS day_of_year, CAST(month(ds) AS INT) AS month, CAST(year(ds) AS INT) AS year,
CAST(isodow(ds) - 1 AS INT) AS day_of_week FROM ({DENSE})"""
PERIOD_BUCKETS_SQL = f"""SELECT store, sku, ds, CAST((month(ds) - 1) // 6 + 1 AS INT) AS half_year,
CAST((month(ds) - 1) // 3 + 1 AS INT) AS quarter, CAST((month(ds) - 1) // 4 + 1 AS INT) AS quad,
CAST(day(ds) // 7 + 1 AS INT) AS week_of_month FROM ({DENSE})"""
CALENDAR_FLAGS_SQL = f"""SELECT store, sku, ds, CAST(isodow(ds) IN (6, 7) AS INT) AS is_weekend,
CAST(isodow(ds) = 3 AS INT) AS is_wednesday, CAST(month(ds) = 8 AS INT) AS is_month_08 FROM ({DENSE})"""
CYCLICAL_ENCODE_SQL = f"""SELECT store, sku, ds,
sin(2 * pi() * (isodow(ds) - 1) / 7) AS sin_day_of_week, cos(2 * pi() * (isodow(ds) - 1) / 7) AS cos_day_of_week,
sin(2 * pi() * month(ds) / 12) AS sin_month, cos(2 * pi() * month(ds) / 12) AS cos_month,
sin(2 * pi() * ((month(ds) - 1) // 4 + 1) / 3) AS sin_quad, cos(2 * pi() * ((month(ds) - 1) // 4 + 1) / 3) AS cos_quad
FROM ({DENSE})"""
WEEKLY_FOURIER_SQL = f"""SELECT store, sku, ds,
sin(2 * pi() * 1 * (isodow(ds) - 1) / 7) AS sin_week_1, cos(2 * pi() * 1 * (isodow(ds) - 1) / 7) AS cos_week_1,
sin(2 * pi() * 2 * (isodow(ds) - 1) / 7) AS sin_week_2, cos(2 * pi() * 2 * (isodow(ds) - 1) / 7) AS cos_week_2
FROM ({SIGNED})"""
YEARLY_FOURIER_SQL = f"""SELECT store, sku, ds, t,
sin(2 * pi() * 1 * t / 365) AS sin_year_1, cos(2 * pi() * 1 * t / 365) AS cos_year_1,
sin(2 * pi() * 2 * t / 365) AS sin_year_2, cos(2 * pi() * 2 * t / 365) AS cos_year_2,
sin(2 * pi() * 3 * t / 365) AS sin_year_3, cos(2 * pi() * 3 * t / 365) AS cos_year_3
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY store, sku ORDER BY ds) - 1 AS BIGINT) AS t FROM ({DENSE}))"""
MONTH_INDEX_SQL = f"""SELECT store, sku, ds,
CAST((year(ds) - min(year(ds)) OVER (PARTITION BY store, sku)) * 12 + month(ds) AS INT) AS month_index FROM ({DENSE})"""
MULTI_MONTH_CYCLE_SQL = f"""SELECT store, sku, ds, sin(2 * pi() * month_index / 8) AS sin_8m, cos(2 * pi() * month_index / 8) AS cos_8m,
CAST(month_index % 4 = 2 AS INT) AS is_peak_8m FROM ({MONTH_INDEX_SQL})"""
INTERACTIONS_SQL = f"""SELECT store, sku, ds, CAST(CAST(isodow(ds) IN (6, 7) AS INT) * month(ds) AS INT) AS weekend_x_month,
CAST((isodow(ds) - 1) * ((month(ds) - 1) // 3 + 1) AS INT) AS dayofweek_x_quarter FROM ({DENSE})"""
_W = "OVER (PARTITION BY store, sku ORDER BY ds"
LAGS_SQL = f"""SELECT store, sku, ds, """ + ", ".join(
    f"CAST(lag(y, {k}) {_W}) AS DOUBLE) AS y_lag_{k}" for k in (3, 7, 14, 30)
) + f" FROM ({DENSE})"
DIFFS_SQL = f"""SELECT store, sku, ds, """ + ", ".join(
    f"CAST(y - lag(y, {k}) {_W}) AS DOUBLE) AS y_diff_{k}" for k in (3, 7)
) + f" FROM ({SIGNED})"
ROLLING_MEAN_PARTIAL_SQL = f"""SELECT store, sku, ds, """ + ", ".join(
    f"avg(y) {_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS y_roll_mean_{n}" for n in (7, 14)
) + f" FROM ({SIGNED})"
ROLLING_STD_PARTIAL_SQL = f"""SELECT store, sku, ds, """ + ", ".join(
    f"stddev_samp(y) {_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS y_roll_std_{n}" for n in (7, 14)
) + f" FROM ({SIGNED})"
ROLLING_MEAN_FULL_SQL = f"""SELECT store, sku, ds, CASE WHEN count(y) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
THEN avg(y) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS y_roll_mean_3 FROM ({DENSE})"""
ROLLING_STD_FULL_SQL = f"""SELECT store, sku, ds, CASE WHEN count(y) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
THEN stddev_samp(y) {_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS y_roll_std_3 FROM ({DENSE})"""
EWMA_SQL = f"""
WITH RECURSIVE s AS (SELECT store, sku, ds, CAST(y AS DOUBLE) AS y,
  row_number() OVER (PARTITION BY store, sku ORDER BY ds) - 1 AS t FROM ({SIGNED})),
e(store, sku, t, ds, e7, e14) AS (
  SELECT store, sku, t, ds, y, y FROM s WHERE t = 0
  UNION ALL
  SELECT s.store, s.sku, s.t, s.ds, e.e7 * (1 - 2.0 / 8) + s.y * (2.0 / 8), e.e14 * (1 - 2.0 / 15) + s.y * (2.0 / 15)
  FROM e JOIN s ON s.store = e.store AND s.sku = e.sku AND s.t = e.t + 1)
SELECT store, sku, ds, e7 AS y_ewm_7, e14 AS y_ewm_14 FROM e"""
IMPUTE_MEAN_SQL = f"""SELECT store, sku, ds,
coalesce(y_lag_3, avg(y_lag_3) OVER (PARTITION BY store, sku)) AS y_lag_3,
coalesce(y_lag_7, avg(y_lag_7) OVER (PARTITION BY store, sku)) AS y_lag_7
FROM (SELECT store, sku, ds, CAST(lag(y, 3) {_W}) AS DOUBLE) AS y_lag_3, CAST(lag(y, 7) {_W}) AS DOUBLE) AS y_lag_7 FROM ({SIGNED}))"""
ORDER_SERIES_SQL = f"SELECT store, sku, ds, y, CAST(row_number() {_W}) - 1 AS INT) AS t FROM ({DENSE})"
CHRONOLOGICAL_SPLIT_SQL = f"""SELECT store, sku, ds,
(row_number() {_W}) - 1) >= count(*) OVER (PARTITION BY store, sku) - ceil(0.2 * count(*) OVER (PARTITION BY store, sku)) AS is_test
FROM ({SIGNED})"""
LATEST_ROWS_SQL = f"""SELECT store, sku, ds, y, rank FROM (SELECT *, CAST(row_number() OVER (PARTITION BY store, sku ORDER BY ds DESC) AS INT) AS rank
FROM ({DENSE})) WHERE rank <= 31"""
EXTEND_FUTURE_SQL = f"""SELECT store, sku, ds, CAST(y AS DOUBLE) AS y, false AS is_future FROM ({DENSE})
UNION ALL SELECT store, sku, CAST(unnest(generate_series(max(ds) + 1, max(ds) + 30, INTERVAL 1 DAY)) AS DATE), NULL::DOUBLE, true
FROM ({DENSE}) GROUP BY store, sku"""
FORECAST_HORIZON_SQL = f"""WITH last AS (SELECT store, sku, max(ds) AS last_ds FROM ({DENSE}) GROUP BY ALL)
SELECT r.request_id, r.store, r.sku, l.last_ds, coalesce(r.end_date, DATE '2026-12-31') AS end_date,
CAST(CASE WHEN l.last_ds IS NULL THEN NULL WHEN coalesce(r.end_date, DATE '2026-12-31') - l.last_ds <= 0 THEN 30
ELSE coalesce(r.end_date, DATE '2026-12-31') - l.last_ds END AS INT) AS horizon
FROM forecast_requests r LEFT JOIN last l ON r.store IS NOT DISTINCT FROM l.store AND r.sku IS NOT DISTINCT FROM l.sku"""
SERIES_COVERAGE_SQL = f"""SELECT store, sku, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS days,
count(*) FILTER (WHERE y = 0) AS zero_days, CAST(sum(y) AS BIGINT) AS total_y, max(y) AS max_y FROM ({DENSE}) GROUP BY ALL"""
SHORT_SERIES_SQL = f"SELECT store, sku, count(*) AS days, max(ds) AS last_ds FROM ({DENSE}) GROUP BY ALL HAVING count(*) < 31"
WEEKDAY_PROFILE_SQL = f"""SELECT store, sku, CAST(isodow(ds) - 1 AS INT) AS day_of_week, count(*) AS days, avg(y) AS mean_y
FROM ({DENSE}) GROUP BY ALL"""
TOP_SKUS_PER_STORE_SQL = f"""SELECT store, rank, sku, total FROM (SELECT store, sku, total,
CAST(row_number() OVER (PARTITION BY store ORDER BY total DESC, sku) AS INT) AS rank
FROM (SELECT store, sku, CAST(sum(y) AS BIGINT) AS total FROM ({DENSE}) GROUP BY ALL)) WHERE rank <= 10"""
MONTHLY_ROLLUP_SQL = f"""WITH d AS (SELECT store, sku, CAST(date_trunc('month', ds) AS DATE) AS month, y FROM ({DENSE}))
SELECT 'series' AS level, store, sku, month, CAST(sum(y) AS BIGINT) AS total, count(*) AS days FROM d GROUP BY store, sku, month
UNION ALL SELECT 'store', store, NULL, month, CAST(sum(y) AS BIGINT), count(*) FROM d GROUP BY store, month
UNION ALL SELECT 'all', NULL, NULL, month, CAST(sum(y) AS BIGINT), count(*) FROM d GROUP BY month"""
YEAR_OVER_YEAR_SQL = f"""WITH t AS (SELECT store, sku, CAST(year(ds) AS INT) AS year, CAST(sum(y) AS BIGINT) AS total, count(*) AS days
FROM ({DENSE}) GROUP BY ALL)
SELECT a.store, a.sku, a.year, a.total, a.days, b.total AS prev_total,
CASE WHEN b.total IS NULL OR b.total = 0 THEN NULL ELSE a.total / b.total - 1 END AS growth
FROM t a LEFT JOIN t b ON a.store = b.store AND a.sku = b.sku AND b.year = a.year - 1"""
SALES_SPIKES_SQL = f"""SELECT store, sku, ds, y, mean_prev, std_prev, (y - mean_prev) / std_prev AS score FROM (
SELECT store, sku, ds, y,
CASE WHEN count(y) {_W} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN avg(y) {_W} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS mean_prev,
CASE WHEN count(y) {_W} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28 THEN stddev_samp(y) {_W} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS std_prev
FROM ({DENSE})) WHERE std_prev > 0 AND y > mean_prev + 3 * std_prev"""
HOLDOUT_METRICS_SQL = f"""WITH s AS (SELECT store, sku, ds, CAST(y AS DOUBLE) AS y, CAST(lag(y, 7) {_W}) AS DOUBLE) AS p,
row_number() {_W}) - 1 AS t, count(*) OVER (PARTITION BY store, sku) AS n FROM ({DENSE})),
te AS (SELECT * FROM s WHERE t >= n - ceil(0.2 * n) AND p IS NOT NULL)
SELECT store, sku, count(*) AS n_test, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
CASE WHEN sum((y - my) * (y - my)) > 0 THEN 1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) END AS r2
FROM (SELECT *, avg(y) OVER (PARTITION BY store, sku) AS my FROM te) GROUP BY ALL"""
LOAD_LEDGER_ENTRIES_SQL = f"SELECT entry_id, store, sku, {_lenient_date('date_raw')} AS ds, {_amount('value_raw')} AS y FROM ledger_entries"
PARSE_DATE_LENIENT_SQL = f"SELECT entry_id, {_lenient_date('date_raw')} AS ds FROM ledger_entries"
LEDGER_DAILY_TOTALS_SQL = f"""SELECT store, sku, ds, CAST(sum(y) AS BIGINT) AS y, count(*) AS entries
FROM ({LOAD_LEDGER_ENTRIES_SQL}) WHERE ds IS NOT NULL GROUP BY ALL"""
LEDGER_ENTRY_DEDUP_SQL = """SELECT entry_id, source, store, sku, date_raw, value_raw, exported_at, copies FROM (
SELECT *, count(*) OVER g AS copies, row_number() OVER (g ORDER BY exported_at DESC NULLS LAST, entry_id DESC) AS rn
FROM ledger_entries WINDOW g AS (PARTITION BY source, store, sku, date_raw, value_raw)) WHERE rn = 1"""
LEDGER_RECONCILIATION_SQL = f"""WITH a AS (SELECT store, sku, ds, CAST(sum(y) AS BIGINT) AS y FROM (
  SELECT store, sku, {_strict_date('date_raw')} AS ds, {_amount('value_raw')} AS y FROM ({_LEDGER})) WHERE ds IS NOT NULL GROUP BY ALL),
b AS (SELECT store, sku, ds, y FROM ({LEDGER_DAILY_TOTALS_SQL}))
SELECT coalesce(a.store, b.store) AS store, coalesce(a.sku, b.sku) AS sku, coalesce(a.ds, b.ds) AS ds, a.y AS y_logs, b.y AS y_ledger,
coalesce(a.y, 0) - coalesce(b.y, 0) AS diff
FROM a FULL OUTER JOIN b ON a.store IS NOT DISTINCT FROM b.store AND a.sku IS NOT DISTINCT FROM b.sku AND a.ds = b.ds
WHERE coalesce(a.y, 0) <> coalesce(b.y, 0)"""
FAILED_FILES_SQL = """SELECT DISTINCT f.path FROM log_files f LEFT JOIN (SELECT path, sum(octet_length(encode(line)) + 1) AS b
FROM log_lines GROUP BY path) l ON f.path = l.path WHERE lower(f.path) LIKE '%.txt' AND f.size_bytes <> coalesce(l.b, 0)"""
REJECTED_LINES_SQL = f"""WITH c AS (SELECT path, line_no, line, replace({_strip('replace(replace(line, chr(26), ' + chr(39) * 2 + '), chr(65533), ' + chr(39) * 2 + ')')}, '"', '') AS clean
FROM ({_SCAN})), p AS (SELECT *, string_split(clean, ',') AS parts FROM c)
SELECT path, line_no, CASE WHEN clean = '' THEN 'blank' WHEN len(parts) < 5 THEN 'short' ELSE 'bad_date' END AS reason, line
FROM p WHERE clean = '' OR len(parts) < 5 OR ({_strict_date(_strip('parts[1]'))}) IS NULL"""
_DATED = f"SELECT *, {_strict_date('date_raw')} AS ds FROM ({_LEDGER})"
LATE_LINES_SQL = f"""SELECT l.path, l.line_no, l.ds, f.arrived_at, CAST(CAST(f.arrived_at AS DATE) - l.ds AS INT) AS lag_days
FROM ({_DATED}) l JOIN log_files f ON l.path = f.path WHERE l.ds IS NOT NULL AND CAST(f.arrived_at AS DATE) - l.ds > 35"""
FILE_FRESHNESS_SQL = f"""SELECT f.path, coalesce(r.rows, 0) AS rows, r.min_ds, r.max_ds, f.arrived_at,
CAST(CAST(f.arrived_at AS DATE) - r.max_ds AS INT) AS lag_days FROM log_files f LEFT JOIN (
SELECT path, count(*) AS rows, min(ds) AS min_ds, max(ds) AS max_ds FROM ({_DATED}) WHERE ds IS NOT NULL GROUP BY path) r
ON f.path = r.path WHERE lower(f.path) LIKE '%.txt'"""
SKU_DESCRIPTION_VARIANTS_SQL = f"""WITH p AS (SELECT string_split(clean, ',') AS parts FROM ({CLEAN_LINES_SQL})),
d AS (SELECT {_strip('parts[3]')} AS sku, {_strip('parts[4]')} AS descr FROM p WHERE len(parts) >= 5
AND ({_strict_date(_strip('parts[1]'))}) IS NOT NULL)
SELECT sku, count(DISTINCT descr) AS variants, count(*) AS lines, CAST(max(length(descr)) AS INT) AS longest
FROM d GROUP BY sku HAVING count(DISTINCT descr) > 1"""
SALES_OUTSIDE_STORE_DATES_SQL = f"""SELECT l.path, l.line_no, l.store, l.sku, l.ds,
CASE WHEN s.store IS NULL THEN 'unknown_store' WHEN l.ds < s.opened_on THEN 'before_open'
WHEN s.closed_on IS NOT NULL AND l.ds > s.closed_on THEN 'after_close' END AS reason
FROM ({_DATED}) l LEFT JOIN stores s ON l.store = s.store
WHERE l.ds IS NOT NULL AND (s.store IS NULL OR l.ds < s.opened_on OR (s.closed_on IS NOT NULL AND l.ds > s.closed_on))"""
DUPLICATE_FILES_SQL = f"""WITH f AS (SELECT path, count(*) AS lines, string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS body
FROM ({_SCAN}) GROUP BY path),
g AS (SELECT lines, body, min(path) AS group_path, count(*) AS copies FROM f GROUP BY lines, body HAVING count(*) > 1)
SELECT f.path, g.group_path, f.lines, g.copies FROM f JOIN g ON f.lines = g.lines AND f.body = g.body"""
APPROX_DISTINCT_SKUS_SQL = f"""SELECT store, CAST(date_trunc('month', ds) AS DATE) AS month, count(DISTINCT sku) AS skus
FROM ({DENSE}) WHERE y > 0 GROUP BY ALL"""
CONSTANT_QUANTILE_BASELINE_SQL = f"""WITH d AS (SELECT * FROM (SELECT *, row_number() {_W}) AS rn FROM ({DENSE})) WHERE rn > 30),
s AS (SELECT *, row_number() {_W}) - 1 AS t, count(*) OVER (PARTITION BY store, sku) AS n FROM d)
SELECT store, sku, count(*) AS n_train, quantile_cont(CAST(y AS DOUBLE), 0.1) AS q10, quantile_cont(CAST(y AS DOUBLE), 0.5) AS q50,
quantile_cont(CAST(y AS DOUBLE), 0.9) AS q90 FROM s WHERE t < n - ceil(0.2 * n) GROUP BY ALL"""

DATA_QUALITY_SUMMARY_SQL = f"""WITH s AS (SELECT path, count(*) AS lines FROM ({_SCAN}) GROUP BY path),
r AS (SELECT path, count(*) FILTER (WHERE reason = 'blank') AS blank, count(*) FILTER (WHERE reason = 'short') AS short,
count(*) FILTER (WHERE reason = 'bad_date') AS bad_date FROM ({REJECTED_LINES_SQL}) GROUP BY path),
d AS (SELECT path, count(*) AS dated_rows FROM ({_DATED}) WHERE ds IS NOT NULL GROUP BY path),
l AS (SELECT path, count(*) AS late_rows FROM ({LATE_LINES_SQL}) GROUP BY path),
o AS (SELECT path, count(*) FILTER (WHERE reason = 'unknown_store') AS unknown_store,
count(*) FILTER (WHERE reason = 'before_open') AS before_open, count(*) FILTER (WHERE reason = 'after_close') AS after_close
FROM ({SALES_OUTSIDE_STORE_DATES_SQL}) GROUP BY path),
p AS (SELECT path FROM s UNION SELECT path FROM log_files WHERE lower(path) LIKE '%.txt')
SELECT p.path, f.arrived_at, coalesce(s.lines, 0) AS lines, coalesce(r.blank, 0) AS blank, coalesce(r.short, 0) AS short,
coalesce(r.bad_date, 0) AS bad_date, coalesce(d.dated_rows, 0) AS dated_rows, coalesce(l.late_rows, 0) AS late_rows,
coalesce(o.unknown_store, 0) AS unknown_store, coalesce(o.before_open, 0) AS before_open, coalesce(o.after_close, 0) AS after_close
FROM p LEFT JOIN log_files f ON p.path = f.path LEFT JOIN s ON p.path = s.path LEFT JOIN r ON p.path = r.path
LEFT JOIN d ON p.path = d.path LEFT JOIN l ON p.path = l.path LEFT JOIN o ON p.path = o.path"""

STREAM_DAILY_TOTALS_SQL = f"""SELECT store, sku, ds, CAST(sum(y) AS BIGINT) AS y FROM (
SELECT store, sku, {_strict_date('date_raw')} AS ds, {_amount(_unsigned('value_raw'))} AS y FROM ({_LEDGER})) WHERE ds IS NOT NULL GROUP BY ALL"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "scan_text_tree": SCAN_TEXT_TREE_SQL,
    "clean_lines": CLEAN_LINES_SQL,
    "ingest_log_tree": INGEST_LOG_TREE_SQL,
    "parse_date_strict": PARSE_DATE_STRICT_SQL,
    "coerce_amount": COERCE_AMOUNT_SQL,
    "strip_sign": STRIP_SIGN_SQL,
    "dense_daily_series": DENSE_DAILY_SERIES_SQL,
    "signed_daily_totals": SIGNED_DAILY_TOTALS_SQL,
    "store_daily_series": STORE_DAILY_SERIES_SQL,
    "region_daily_series": REGION_DAILY_SERIES_SQL,
    "fill_calendar": FILL_CALENDAR_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "period_buckets": PERIOD_BUCKETS_SQL,
    "calendar_flags": CALENDAR_FLAGS_SQL,
    "cyclical_encode": CYCLICAL_ENCODE_SQL,
    "weekly_fourier": WEEKLY_FOURIER_SQL,
    "yearly_fourier": YEARLY_FOURIER_SQL,
    "month_index": MONTH_INDEX_SQL,
    "multi_month_cycle": MULTI_MONTH_CYCLE_SQL,
    "interactions": INTERACTIONS_SQL,
    "lags": LAGS_SQL,
    "diffs": DIFFS_SQL,
    "rolling_mean_partial": ROLLING_MEAN_PARTIAL_SQL,
    "rolling_std_partial": ROLLING_STD_PARTIAL_SQL,
    "rolling_mean_full": ROLLING_MEAN_FULL_SQL,
    "rolling_std_full": ROLLING_STD_FULL_SQL,
    "ewma": EWMA_SQL,
    "impute_mean": IMPUTE_MEAN_SQL,
    "order_series": ORDER_SERIES_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "latest_rows": LATEST_ROWS_SQL,
    "extend_future": EXTEND_FUTURE_SQL,
    "forecast_horizon": FORECAST_HORIZON_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "short_series": SHORT_SERIES_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "top_skus_per_store": TOP_SKUS_PER_STORE_SQL,
    "monthly_rollup": MONTHLY_ROLLUP_SQL,
    "year_over_year": YEAR_OVER_YEAR_SQL,
    "sales_spikes": SALES_SPIKES_SQL,
    "holdout_metrics": HOLDOUT_METRICS_SQL,
    "load_ledger_entries": LOAD_LEDGER_ENTRIES_SQL,
    "parse_date_lenient": PARSE_DATE_LENIENT_SQL,
    "ledger_daily_totals": LEDGER_DAILY_TOTALS_SQL,
    "ledger_entry_dedup": LEDGER_ENTRY_DEDUP_SQL,
    "ledger_reconciliation": LEDGER_RECONCILIATION_SQL,
    "failed_files": FAILED_FILES_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "late_lines": LATE_LINES_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
    "file_freshness": FILE_FRESHNESS_SQL,
    "sku_description_variants": SKU_DESCRIPTION_VARIANTS_SQL,
    "sales_outside_store_dates": SALES_OUTSIDE_STORE_DATES_SQL,
    "duplicate_files": DUPLICATE_FILES_SQL,
    "constant_quantile_baseline": CONSTANT_QUANTILE_BASELINE_SQL,
}
