"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a complete query over the input tables, registered as views
under their own names, written independently of the Spark code: the kept
landing by ``row_number``, month-over-month by a self join, and so on. The
tests compare each job with its statement here. Defaults match the jobs'.
"""

# The history: one row per series and day, earliest load day first, then latest landing.
HISTORY = """
history AS (
  SELECT series_id, date, buy_price, sell_price FROM (
    SELECT series_id, date, buy_price, sell_price,
           row_number() OVER (PARTITION BY series_id, date ORDER BY load_date, landed_at DESC) AS rn
    FROM raw_quotes) WHERE rn = 1)"""

# Headline means below are exact decimal sums divided in double, so ties round the same on every run.

# The recent window as of 2026-12-31: six calendar months back, no upper bound.
RECENT = HISTORY + """,
recent AS (SELECT * FROM history WHERE date >= (DATE '2026-12-31' - INTERVAL 6 MONTH)::DATE)"""

# Usable recent rows ranked from the end (rev 1 = latest), for series with more than 14 of them.
RANKED = RECENT + """,
usable AS (SELECT * FROM recent WHERE buy_price IS NOT NULL AND NOT isnan(buy_price)),
ranked AS (
  SELECT series_id, date, buy_price,
         row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rev,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM usable),
split AS (
  SELECT *, CASE WHEN rev <= 14 THEN 'test' ELSE 'train' END AS split,
         CASE WHEN rev <= 14 THEN 15 - rev END AS step
  FROM ranked WHERE n > 14)"""

HISTORY_BUILD_SQL = "WITH" + HISTORY + "\nSELECT * FROM history"

RECENT_WINDOW_SQL = "WITH" + RECENT + "\nSELECT * FROM recent"

DAILY_CHANGE_SQL = "WITH" + RECENT + """,
lagged AS (
  SELECT *, lag(buy_price) OVER w AS pb, lag(sell_price) OVER w AS ps
  FROM recent WINDOW w AS (PARTITION BY series_id ORDER BY date))
SELECT series_id, date, buy_price, sell_price,
  round(CASE WHEN pb IS NULL OR isnan(pb) OR pb = 0 OR buy_price IS NULL OR isnan(buy_price) THEN NULL
             ELSE (buy_price - pb) / pb * 100 END, 2) AS buy_change_pct,
  round(CASE WHEN ps IS NULL OR isnan(ps) OR ps = 0 OR sell_price IS NULL OR isnan(sell_price) THEN NULL
             ELSE (sell_price - ps) / ps * 100 END, 2) AS sell_change_pct
FROM lagged"""


def _anomaly_sql(source: str) -> str:
    return f""",
cleaned AS (SELECT *, CASE WHEN isnan(buy_price) THEN NULL ELSE buy_price END AS b FROM {source}),
stats AS (
  SELECT *, lag(b) OVER (PARTITION BY series_id ORDER BY date) AS p,
         avg(b) OVER (PARTITION BY series_id) AS m, stddev_samp(b) OVER (PARTITION BY series_id) AS sd
  FROM cleaned),
scored AS (
  SELECT *, CASE WHEN b IS NULL OR sd IS NULL OR sd = 0 THEN NULL ELSE (b - m) / sd END AS z,
         CASE WHEN p IS NULL OR p = 0 OR b IS NULL THEN NULL ELSE (b - p) / p END AS ret
  FROM stats)
SELECT series_id, date, buy_price, sell_price, round(ret, 6) AS "return", round(z, 6) AS zscore_buy,
       CAST(CASE WHEN abs(z) > 3 THEN 1 ELSE 0 END AS INTEGER) AS anomaly_flag
FROM scored"""


ANOMALIES_SQL = "WITH" + RECENT + _anomaly_sql("recent")

HISTORY_ANOMALIES_SQL = "WITH" + HISTORY + _anomaly_sql("history")

RECENT_PRICE_STATS_SQL = "WITH" + RECENT + """,
cleaned AS (SELECT series_id, CASE WHEN isnan(buy_price) THEN NULL ELSE buy_price END AS b FROM recent)
SELECT series_id, count(b) AS n, avg(b) AS avg_buy, stddev_samp(b) AS std_buy FROM cleaned GROUP BY series_id"""

# Monthly statistics per series and month over the history; comparisons with a mean use exact decimals.
MONTHLY = HISTORY + """,
hm AS (
  SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month,
         CASE WHEN isnan(buy_price) THEN NULL ELSE buy_price END AS b,
         CASE WHEN isnan(sell_price) THEN NULL ELSE sell_price END AS s
  FROM history),
agg AS (
  SELECT series_id, month, avg(b) AS avg_buy_price, avg(s) AS avg_sell_price, min(b) AS min_buy_price,
         max(b) AS max_buy_price, stddev_pop(b) AS volatility, quantile_cont(b, 0.5) AS median_buy_price,
         quantile_cont(b, 0.25) AS q1_buy_price, quantile_cont(b, 0.75) AS q3_buy_price,
         avg(CASE WHEN b IS NOT NULL AND s IS NOT NULL THEN s - b END) AS avg_spread,
         sum(CAST(b AS DECIMAL(18, 6))) AS dsum, count(b) AS n
  FROM hm GROUP BY series_id, month),
above AS (
  SELECT hm.series_id, hm.month,
         count(*) FILTER (WHERE CAST(hm.b AS DECIMAL(18, 6)) * agg.n > agg.dsum) AS above_avg_days
  FROM hm JOIN agg USING (series_id, month) GROUP BY hm.series_id, hm.month),
monthly AS (
  SELECT a.series_id, a.month, a.avg_buy_price, a.avg_sell_price, a.min_buy_price, a.max_buy_price,
         a.volatility, a.median_buy_price, a.q1_buy_price, a.q3_buy_price,
         a.q3_buy_price - a.q1_buy_price AS iqr_buy_price,
         CASE WHEN p.avg_buy_price IS NULL OR p.avg_buy_price = 0 THEN NULL
              WHEN a.dsum * p.n = p.dsum * a.n THEN 0.0
              ELSE (a.avg_buy_price - p.avg_buy_price) / p.avg_buy_price END AS month_return,
         CASE WHEN a.n > 0 AND p.n > 0 AND a.dsum * p.n > p.dsum * a.n THEN 'up'
              WHEN a.n > 0 AND p.n > 0 AND a.dsum * p.n < p.dsum * a.n THEN 'down' ELSE 'flat' END
              AS trend_direction,
         CAST(ab.above_avg_days AS BIGINT) AS above_avg_days,
         a.max_buy_price - a.min_buy_price AS max_drawdown,
         a.avg_spread
  FROM agg a
  JOIN above ab USING (series_id, month)
  LEFT JOIN agg p ON p.series_id = a.series_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE))"""

_MONTHLY_COLUMNS = """series_id, month, avg_buy_price, avg_sell_price, min_buy_price, max_buy_price, volatility,
  median_buy_price, q1_buy_price, q3_buy_price, iqr_buy_price, month_return, trend_direction, above_avg_days,
  max_drawdown"""

MONTHLY_STATS_SQL = "WITH" + MONTHLY + f"\nSELECT {_MONTHLY_COLUMNS} FROM monthly"

MONTHLY_REFRESH_SQL = "WITH" + MONTHLY + f""",
touched0 AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM raw_quotes
             WHERE load_date >= DATE '2026-12-01'),
touched AS (SELECT month FROM touched0 UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM touched0)
SELECT {_MONTHLY_COLUMNS} FROM monthly WHERE month IN (SELECT month FROM touched)"""

MONTHLY_BACKFILL_SQL = "WITH" + MONTHLY + f"""
SELECT {_MONTHLY_COLUMNS} FROM monthly WHERE month BETWEEN DATE '1998-01-01' AND DATE '2026-12-01'"""

MONTHLY_SPREAD_SQL = "WITH" + MONTHLY + "\nSELECT series_id, month, avg_spread FROM monthly"

MONTHLY_METRIC_SERIES_SQL = "WITH" + MONTHLY + "\n" + "\nUNION ALL\n".join(
    f"SELECT series_id, month, '{m}' AS metric, {m} AS value FROM monthly"
    for m in ("avg_buy_price", "avg_sell_price", "avg_spread", "volatility", "max_buy_price", "min_buy_price")
)

RAW_DAY_READ_SQL = "SELECT * FROM raw_quotes WHERE load_date = DATE '2026-12-31'"

RAW_QUOTE_CHECKS_SQL = """
SELECT * FROM (
  SELECT series_id, load_date, date, buy_price, sell_price, landed_at,
    CASE WHEN buy_price IS NULL OR isnan(buy_price) THEN 'missing_buy'
         WHEN sell_price IS NULL OR isnan(sell_price) THEN 'missing_sell'
         WHEN buy_price <= 0 OR sell_price <= 0 THEN 'non_positive'
         WHEN date > load_date THEN 'future_date' END AS reason
  FROM raw_quotes) WHERE reason IS NOT NULL"""

QUOTE_REVISIONS_SQL = "WITH" + HISTORY + """,
per_quote AS (
  SELECT series_id, date, count(DISTINCT (buy_price, sell_price)) AS pairs,
         count(DISTINCT (load_date, landed_at)) AS landings,
         min(load_date) AS first_load, max(load_date) AS last_load
  FROM raw_quotes GROUP BY series_id, date)
SELECT q.series_id, q.date, CAST(q.landings AS BIGINT) AS landings, q.first_load, q.last_load,
       h.buy_price AS kept_buy, h.sell_price AS kept_sell
FROM per_quote q JOIN history h USING (series_id, date) WHERE q.pairs > 1"""

RECENT_SUMMARY_SQL = "WITH" + RECENT + """
SELECT series_id,
       round_even(CAST(sum(CAST(CASE WHEN isnan(buy_price) THEN NULL ELSE buy_price END AS DECIMAL(18, 6)))
                       AS DOUBLE) / count(CASE WHEN isnan(buy_price) THEN NULL ELSE buy_price END) * 100, 0) / 100
         AS avg_buy_price,
       count(*) AS days
FROM recent GROUP BY series_id"""

HISTORY_SUMMARY_SQL = "WITH" + HISTORY + """,
cleaned AS (SELECT series_id, CASE WHEN isnan(buy_price) THEN NULL ELSE buy_price END AS b FROM history)
SELECT series_id, round_even(min(b) * 100, 0) / 100 AS min_buy, round_even(max(b) * 100, 0) / 100 AS max_buy,
       round_even(CAST(sum(CAST(b AS DECIMAL(18, 6))) AS DOUBLE) / count(b) * 100, 0) / 100 AS avg_buy,
       round_even(stddev_samp(b) * 100, 0) / 100 AS std_buy
FROM cleaned GROUP BY series_id"""

HISTORY_RANGE_SQL = "WITH" + HISTORY + """
SELECT * FROM history WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'"""

DATE_BOUNDS_SQL = "WITH" + HISTORY + """
SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM history GROUP BY series_id"""

# The latest issue of each series, one row per step, the greatest forecast_id winning.
CURRENT = """
current_fc AS (
  SELECT series_id, step, date, forecast, version, issued_on FROM (
    SELECT f.*, row_number() OVER (PARTITION BY series_id, step ORDER BY forecast_id DESC) AS rn
    FROM forecast_runs f
    WHERE issued_on = (SELECT max(issued_on) FROM forecast_runs g WHERE g.series_id = f.series_id))
  WHERE rn = 1)"""

CURRENT_FORECAST_SQL = "WITH" + CURRENT + "\nSELECT * FROM current_fc"

ACTUAL_FORECAST_TIMELINE_SQL = "WITH" + RECENT + "," + CURRENT + """
SELECT series_id, date, 'actual' AS type, buy_price FROM recent
UNION ALL
SELECT series_id, date, 'forecast' AS type, forecast AS buy_price FROM current_fc"""

FORECAST_HEADLINE_SQL = "WITH" + RECENT + "," + CURRENT + """,
last_actual AS (
  SELECT series_id, CASE WHEN isnan(buy_price) THEN NULL ELSE buy_price END AS last_actual FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn FROM recent) WHERE rn = 1),
ends AS (
  SELECT series_id,
         max(CASE WHEN r_first = 1 THEN forecast END) AS first_forecast,
         max(CASE WHEN r_last = 1 THEN forecast END) AS last_forecast
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS r_first,
               row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS r_last FROM current_fc)
  GROUP BY series_id)
SELECT e.series_id, round_even(l.last_actual * 100, 0) / 100 AS last_actual,
       round_even(e.first_forecast * 100, 0) / 100 AS first_forecast,
       round_even(e.last_forecast * 100, 0) / 100 AS last_forecast
FROM ends e LEFT JOIN last_actual l USING (series_id)"""

MATCHED = HISTORY + """,
fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, issued_on, step ORDER BY forecast_id DESC) AS rn
    FROM forecast_runs) WHERE rn = 1),
matched AS (
  SELECT fc.series_id, fc.issued_on, fc.step, fc.date, fc.forecast, h.buy_price AS actual,
         CASE WHEN h.buy_price IS NULL OR isnan(h.buy_price) OR fc.forecast IS NULL OR isnan(fc.forecast)
              THEN NULL ELSE h.buy_price - fc.forecast END AS error,
         fc.version
  FROM fc JOIN history h USING (series_id, date))"""

FORECAST_VS_ACTUAL_SQL = "WITH" + MATCHED + "\nSELECT * FROM matched"


def _scores(source: str, keys: str, with_n: bool) -> str:
    n = "count(*) AS n, " if with_n else ""
    return f""",
e AS (SELECT *, actual - forecast AS err, avg(actual) OVER (PARTITION BY {keys}) AS mean_actual FROM {source})
SELECT {keys}, {n}sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae,
       avg(CASE WHEN actual <> 0 THEN abs(err) / abs(actual) END) * 100 AS mape,
       CASE WHEN sum((actual - mean_actual) * (actual - mean_actual)) = 0 THEN NULL
            ELSE 1 - sum(err * err) / sum((actual - mean_actual) * (actual - mean_actual)) END AS r2
FROM e GROUP BY {keys}"""


FORECAST_ACCURACY_SQL = "WITH" + MATCHED + """,
ok AS (SELECT * FROM matched WHERE error IS NOT NULL)""" + _scores("ok", "series_id, version", True)

FETCH_BACKLOG_SQL = """
WITH providers AS (SELECT DISTINCT provider FROM series_catalog WHERE provider IS NOT NULL),
bounds AS (SELECT min(load_date) AS s, max(load_date) AS e FROM feed_payloads),
days AS (
  SELECT p.provider, CAST(d AS DATE) AS load_date
  FROM providers p, bounds b,
       unnest(generate_series(CAST(b.s AS TIMESTAMP), CAST(b.e AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)),
att AS (
  SELECT provider, load_date, count(*) AS attempts, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok
  FROM feed_payloads GROUP BY provider, load_date),
last AS (
  SELECT provider, load_date, status AS last_status FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, load_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM feed_payloads) WHERE rn = 1)
SELECT d.provider, d.load_date, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts,
       CAST(l.last_status AS INTEGER) AS last_status
FROM days d LEFT JOIN att a USING (provider, load_date) LEFT JOIN last l USING (provider, load_date)
WHERE coalesce(a.ok, 0) = 0"""

SCORED_RUNS = """
scored AS (SELECT * FROM model_runs WHERE rmse IS NOT NULL AND NOT isnan(rmse))"""

BATCH_WINNER_SQL = "WITH" + SCORED_RUNS + """
SELECT series_id, batch_id, run_id, model, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, batch_id ORDER BY rmse, model_order, run_id) AS rn
  FROM scored) WHERE rn = 1"""

BEST = SCORED_RUNS + """,
best AS (
  SELECT series_id, run_id, batch_id, model, rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY rmse, batch_id DESC, run_id) AS rn
    FROM scored) WHERE rn = 1)"""

BEST_RUN_SQL = "WITH" + BEST + "\nSELECT * FROM best"

TRAINING_GATE_SQL = """
SELECT run_id, series_id, batch_id, rmse,
       coalesce(rmse IS NOT NULL AND NOT isnan(rmse) AND rmse <= 500, false) AS passed
FROM model_runs"""

REGISTER_WINNERS_SQL = "WITH" + SCORED_RUNS + """,
winners AS (
  SELECT series_id, run_id, rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, batch_id ORDER BY rmse, model_order, run_id) AS rn
    FROM scored WHERE batch_id = (SELECT max(batch_id) FROM model_runs)) WHERE rn = 1),
maxv AS (SELECT name, max(version) AS mv FROM model_versions GROUP BY name)
SELECT 'forecast/' || w.series_id AS name, CAST(coalesce(m.mv, 0) + 1 AS INTEGER) AS version, w.run_id,
       'Production' AS stage, w.series_id
FROM winners w LEFT JOIN maxv m ON m.name = 'forecast/' || w.series_id
WHERE w.rmse <= 500"""

LIVE = """
live AS (
  SELECT name, series_id, version, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn
    FROM model_versions WHERE stage = 'Production') WHERE rn = 1),
lookup AS (
  SELECT l.name, l.series_id, l.version, l.run_id, r.model, r.rmse, r.params
  FROM live l LEFT JOIN model_runs r USING (run_id))"""

PRODUCTION_LOOKUP_SQL = "WITH" + LIVE + "\nSELECT * FROM lookup"

REGISTRY_CHECKS_SQL = """
WITH live_count AS (
  SELECT name, count(*) AS n FROM model_versions WHERE stage = 'Production' GROUP BY name)
SELECT v.name, v.version, v.run_id, v.stage, 'several_production' AS problem
FROM model_versions v JOIN live_count c USING (name) WHERE v.stage = 'Production' AND c.n > 1
UNION ALL
SELECT v.name, v.version, v.run_id, v.stage, 'missing_run' AS problem
FROM model_versions v WHERE v.run_id NOT IN (SELECT run_id FROM model_runs WHERE run_id IS NOT NULL)"""

PROMOTION_SQL = "WITH" + BEST + """,
cand AS (SELECT * FROM best WHERE rmse <= 600),
maxv AS (SELECT name, max(version) AS mv FROM model_versions GROUP BY name),
inc AS (
  SELECT name, run_id AS inc_run FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn
    FROM model_versions WHERE stage = 'Production') WHERE rn = 1),
decided AS (
  SELECT 'forecast/' || c.series_id AS name, CAST(coalesce(m.mv, 0) + 1 AS INTEGER) AS version,
         c.run_id, c.series_id,
         (i.inc_run IS NULL OR r.rmse IS NULL OR isnan(r.rmse) OR c.rmse < r.rmse) AS promote
  FROM cand c
  LEFT JOIN maxv m ON m.name = 'forecast/' || c.series_id
  LEFT JOIN inc i ON i.name = 'forecast/' || c.series_id
  LEFT JOIN model_runs r ON r.run_id = i.inc_run)
SELECT name, version, run_id, series_id, CASE WHEN promote THEN 'Production' ELSE 'Archived' END AS stage
FROM decided
UNION ALL
SELECT DISTINCT v.name, v.version, v.run_id, v.series_id, 'Archived' AS stage
FROM model_versions v JOIN decided d ON d.name = v.name AND d.promote
WHERE v.stage = 'Production'"""

MODEL_ROLLBACK_SQL = """
WITH live AS (SELECT name, max(version) AS lv FROM model_versions WHERE stage = 'Production' GROUP BY name),
target AS (
  SELECT v.name, max(v.version) AS version FROM model_versions v JOIN live l USING (name)
  WHERE v.stage = 'Archived' AND v.version < l.lv GROUP BY v.name),
valid AS (
  SELECT DISTINCT v.name, v.version, v.run_id FROM model_versions v JOIN target t USING (name, version)
  WHERE v.stage <> 'Production')
SELECT name, version, run_id, 'Production' AS stage FROM valid
UNION ALL
SELECT DISTINCT v.name, v.version, v.run_id, 'Archived' AS stage FROM model_versions v
WHERE v.stage = 'Production' AND v.name IN (SELECT name FROM valid)"""

SERVE_MOVING_AVERAGE_SQL = "WITH" + HISTORY + "," + LIVE + """,
served AS (SELECT series_id, version, floor(params[1]) AS w FROM lookup
           WHERE model = 'moving_average' AND params[1] >= 1),
usable AS (
  SELECT h.series_id, h.date, h.buy_price,
         row_number() OVER (PARTITION BY h.series_id ORDER BY h.date DESC) AS rn
  FROM history h WHERE h.buy_price IS NOT NULL AND NOT isnan(h.buy_price)
    AND h.series_id IN (SELECT series_id FROM served)),
level AS (
  SELECT u.series_id, avg(u.buy_price) FILTER (WHERE u.rn <= s.w) AS forecast, max(u.date) AS last_date,
         s.version
  FROM usable u JOIN served s USING (series_id) GROUP BY u.series_id, s.version)
SELECT series_id, CAST(k.step AS INTEGER) AS step, CAST(last_date + CAST(k.step AS INTEGER) AS DATE) AS date,
       forecast, CAST(version AS INTEGER) AS version
FROM level, range(1, 15) AS k(step)"""

HOLDOUT_SPLIT_SQL = "WITH" + RANKED + """
SELECT series_id, date, buy_price, split, CAST(step AS INTEGER) AS step FROM split"""

LAG_FEATURES_SQL = "WITH" + RANKED + """,
f AS (
  SELECT series_id, date, buy_price,
         lag(buy_price, 1) OVER w AS lag1, lag(buy_price, 7) OVER w AS lag7,
         CASE WHEN count(buy_price) OVER w7 = 7 THEN avg(buy_price) OVER w7 END AS rolling_mean7, split
  FROM split
  WINDOW w AS (PARTITION BY series_id ORDER BY date),
         w7 AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT * FROM f WHERE lag1 IS NOT NULL AND lag7 IS NOT NULL AND rolling_mean7 IS NOT NULL"""

LAG_MATRIX_SQL = "WITH" + RECENT + """,
usable AS (SELECT * FROM recent WHERE buy_price IS NOT NULL AND NOT isnan(buy_price)),
m AS (
  SELECT series_id, date, buy_price AS y, """ + ", ".join(
    f"lag(buy_price, {i}) OVER w AS lag_{i}" for i in range(1, 13)
) + """
  FROM usable WINDOW w AS (PARTITION BY series_id ORDER BY date))
SELECT * FROM m WHERE lag_12 IS NOT NULL"""

FUTURE_DATES_SQL = "WITH" + HISTORY + """,
last AS (SELECT series_id, max(date) AS last_date FROM history GROUP BY series_id)
SELECT series_id, CAST(k.step AS INTEGER) AS step, CAST(last_date + CAST(k.step AS INTEGER) AS DATE) AS date
FROM last, range(1, 15) AS k(step)"""

LAST_K_QUOTES_SQL = "WITH" + HISTORY + """
SELECT series_id, date, CAST(rank AS INTEGER) AS rank, buy_price, sell_price FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rank FROM history)
WHERE rank <= 7"""

MOVING_AVERAGE = RANKED + """,
ma AS (
  SELECT series_id, avg(buy_price) AS forecast FROM split WHERE rev BETWEEN 15 AND 21 GROUP BY series_id),
ma_holdout AS (
  SELECT s.series_id, CAST(s.step AS INTEGER) AS step, s.date, s.buy_price AS actual, ma.forecast
  FROM split s JOIN ma USING (series_id) WHERE s.split = 'test')"""

MOVING_AVERAGE_HOLDOUT_SQL = "WITH" + MOVING_AVERAGE + "\nSELECT * FROM ma_holdout"

MOVING_AVERAGE_SCORES_SQL = "WITH" + MOVING_AVERAGE + _scores("ma_holdout", "series_id", False)

SEASONAL_DIFFERENCE_HOLDOUT_SQL = "WITH" + RANKED + """,
t AS (SELECT * FROM split WHERE n >= 22),
tail AS (SELECT series_id, rev, buy_price FROM t WHERE rev BETWEEN 15 AND 22),
test AS (SELECT series_id, date, buy_price AS actual, CAST(15 - rev AS INTEGER) AS step,
                CAST(ceil((15 - rev) / 7.0) AS BIGINT) AS k FROM t WHERE rev <= 14)
SELECT test.series_id, test.step, test.date, test.actual,
       base.buy_price + test.k * (last.buy_price - back.buy_price) AS forecast
FROM test
JOIN tail base ON base.series_id = test.series_id AND base.rev = 15 + 7 * test.k - test.step
JOIN tail last ON last.series_id = test.series_id AND last.rev = 15
JOIN tail back ON back.series_id = test.series_id AND back.rev = 22"""

SERIES_COVERAGE_SQL = "WITH" + HISTORY + """,
bounds AS (SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
           FROM history GROUP BY series_id)
SELECT c.series_id, c.provider, c.code, c.listed_on, c.delisted_on, b.first_date, b.last_date,
       coalesce(b.rows, 0) AS rows,
       CASE WHEN b.first_date IS NULL THEN 'no_quotes'
            WHEN b.first_date < c.listed_on THEN 'before_listing'
            WHEN c.delisted_on IS NOT NULL AND b.last_date >= c.delisted_on THEN 'after_delisting'
            ELSE 'ok' END AS status
FROM series_catalog c LEFT JOIN bounds b USING (series_id)"""

DAILY_MARTS_SQL = "WITH" + MONTHLY + """,
recent AS (SELECT * FROM history WHERE date >= (DATE '2026-12-31' - INTERVAL 6 MONTH)::DATE)
SELECT 'history' AS "table", count(*) AS rows FROM history
UNION ALL SELECT 'recent', count(*) FROM recent
UNION ALL SELECT 'daily_change', count(*) FROM recent
UNION ALL SELECT 'anomalies', count(*) FROM recent
UNION ALL SELECT 'monthly', count(*) FROM monthly"""

FORECAST_DRIFT_SQL = """
WITH fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, issued_on, step ORDER BY forecast_id DESC) AS rn
    FROM forecast_runs) WHERE rn = 1),
lagged AS (
  SELECT *, lag(forecast) OVER w AS previous_forecast, lag(issued_on) OVER w AS previous_issued_on
  FROM fc WINDOW w AS (PARTITION BY series_id, date ORDER BY issued_on))
SELECT series_id, date, issued_on, step, forecast, previous_forecast, previous_issued_on,
       CASE WHEN forecast IS NULL OR isnan(forecast) OR previous_forecast IS NULL OR isnan(previous_forecast)
            THEN NULL ELSE forecast - previous_forecast END AS drift
FROM lagged"""

# Every series at every batch, its best run so far, and the first version with the lowest error in Production.
REGISTRY_REPLAY_SQL = """
WITH batches AS (SELECT DISTINCT batch_id FROM model_runs),
so_far AS (
  SELECT r.series_id, b.batch_id, r.run_id, r.rmse,
         row_number() OVER (PARTITION BY r.series_id, b.batch_id ORDER BY r.rmse, r.batch_id DESC, r.run_id) AS place
  FROM batches b JOIN model_runs r ON r.batch_id <= b.batch_id
  WHERE r.rmse IS NOT NULL AND NOT isnan(r.rmse)),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY batch_id) AS version,
         row_number() OVER (PARTITION BY series_id ORDER BY rmse, batch_id) AS merit
  FROM so_far WHERE place = 1 AND rmse <= 600)
SELECT 'forecast/' || series_id AS name, version, series_id, batch_id, run_id,
       CASE WHEN merit = 1 THEN 'Production' ELSE 'Archived' END AS stage
FROM versions"""

# Late days by their first landing; each month's published figures from the rows landed by its end.
MONTHLY_RESTATEMENTS_SQL = """
WITH late AS (
  SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS late_days FROM (
    SELECT series_id, date FROM raw_quotes GROUP BY series_id, date HAVING min(load_date) > last_day(date))
  GROUP BY ALL),
cuts AS (SELECT DISTINCT month, last_day(month) AS cut FROM late UNION ALL SELECT DISTINCT month, DATE '9999-12-31' FROM late),
known AS (
  SELECT c.month, c.cut, r.series_id, CAST(date_trunc('month', r.date) AS DATE) AS of_month,
         CASE WHEN isnan(r.buy_price) THEN NULL ELSE r.buy_price END AS buy,
         row_number() OVER (PARTITION BY c.month, c.cut, r.series_id, r.date ORDER BY r.load_date, r.landed_at DESC) AS rn
  FROM cuts c JOIN raw_quotes r
    ON r.load_date <= c.cut AND r.date BETWEEN c.month - INTERVAL 1 MONTH AND last_day(c.month)),
means AS (
  SELECT month, cut, series_id, of_month, avg(buy) AS mean, CAST(sum(CAST(buy AS DECIMAL(18, 6))) AS DECIMAL(28, 6)) AS total,
         CAST(count(buy) AS DECIMAL(10, 0)) AS n
  FROM known WHERE rn = 1 GROUP BY ALL),
figures AS (
  SELECT m.month, m.cut, m.series_id, m.mean,
         CASE WHEN m.total * p.n > p.total * m.n THEN 'up' WHEN m.total * p.n < p.total * m.n THEN 'down' ELSE 'flat' END AS trend
  FROM means m LEFT JOIN means p
    ON p.month = m.month AND p.cut = m.cut AND p.series_id = m.series_id AND p.of_month < m.of_month
  WHERE m.of_month = m.month)
SELECT l.series_id, l.month, l.late_days, t.mean AS published_avg_buy, n.mean AS current_avg_buy,
       t.trend AS published_trend, n.trend AS current_trend
FROM late l
LEFT JOIN figures t ON t.series_id = l.series_id AND t.month = l.month AND t.cut = last_day(l.month)
LEFT JOIN figures n ON n.series_id = l.series_id AND n.month = l.month AND n.cut = DATE '9999-12-31'"""

# Slips by the median of the ten prices around; the index as a running product of median changes.
INSTRUMENT_INDEX_SQL = "WITH" + HISTORY + """,
usable AS (SELECT series_id, date, buy_price AS p FROM history WHERE isfinite(buy_price) AND buy_price > 0),
around AS (
  SELECT *, median(p) OVER w AS e, count(*) OVER w AS k FROM usable
  WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)),
fixed AS (
  SELECT series_id, date, CASE WHEN k >= 3 AND p / 10 BETWEEN 0.8 * e AND 1.2 * e THEN p / 10
                               WHEN k >= 3 AND p * 10 BETWEEN 0.8 * e AND 1.2 * e THEN p * 10 ELSE p END AS p
  FROM around),
priced AS (SELECT code, currency, series_id, date, p FROM fixed JOIN series_catalog USING (series_id)),
days AS (
  SELECT *, lag(date) OVER (PARTITION BY code, currency ORDER BY date) AS previous
  FROM (SELECT DISTINCT code, currency, date FROM priced)),
ratios AS (
  SELECT d.code, d.currency, d.date, list_sort(list(a.p / b.p) FILTER (WHERE b.p IS NOT NULL)) AS r, count(b.p) AS matched
  FROM days d JOIN priced a USING (code, currency, date)
  LEFT JOIN priced b ON b.series_id = a.series_id AND b.date = d.previous
  GROUP BY ALL),
changes AS (
  SELECT code, currency, date, matched,
         CASE WHEN matched = 0 THEN 1 WHEN matched % 2 = 1 THEN r[matched // 2 + 1]
              ELSE sqrt(r[matched // 2] * r[matched // 2 + 1]) END AS change
  FROM ratios)
SELECT *, 100 * product(change) OVER (PARTITION BY code, currency ORDER BY date) AS index_value FROM changes"""

ROLLBACK_DEGRADED_SQL = f"""
WITH accuracy AS ({FORECAST_ACCURACY_SQL}),
live AS (SELECT name, series_id, max(version) AS version FROM model_versions WHERE stage = 'Production' GROUP BY ALL)
SELECT l.name, l.series_id, l.version, a.n, a.rmse AS live_rmse,
       (SELECT max(v.version) FROM model_versions v
        WHERE v.name = l.name AND v.stage = 'Archived' AND v.version < l.version) AS rollback_to
FROM live l JOIN accuracy a USING (series_id, version) WHERE a.rmse > 600 AND NOT isnan(a.rmse)"""

DASHBOARD_REFRESH_SQL = f"""
SELECT b.series_id, b.first_date, b.last_date, r.days AS recent_days, r.avg_buy_price AS recent_avg_buy,
       h.min_buy, h.max_buy, h.avg_buy, h.std_buy, f.last_actual, f.first_forecast, f.last_forecast
FROM ({DATE_BOUNDS_SQL}) b
LEFT JOIN ({RECENT_SUMMARY_SQL}) r USING (series_id)
LEFT JOIN ({HISTORY_SUMMARY_SQL}) h USING (series_id)
LEFT JOIN ({FORECAST_HEADLINE_SQL}) f USING (series_id)"""

ORACLES: dict[str, str] = {
    "history_build": HISTORY_BUILD_SQL,
    "history_catch_up": HISTORY_BUILD_SQL,
    "history_stream_catch_up": HISTORY_BUILD_SQL,
    "recent_window": RECENT_WINDOW_SQL,
    "daily_change": DAILY_CHANGE_SQL,
    "anomalies": ANOMALIES_SQL,
    "history_anomalies": HISTORY_ANOMALIES_SQL,
    "recent_price_stats": RECENT_PRICE_STATS_SQL,
    "monthly_stats": MONTHLY_STATS_SQL,
    "stream_monthly_mart": MONTHLY_STATS_SQL,
    "monthly_refresh": MONTHLY_REFRESH_SQL,
    "monthly_backfill": MONTHLY_BACKFILL_SQL,
    "monthly_spread": MONTHLY_SPREAD_SQL,
    "monthly_metric_series": MONTHLY_METRIC_SERIES_SQL,
    "raw_day_read": RAW_DAY_READ_SQL,
    "raw_quote_checks": RAW_QUOTE_CHECKS_SQL,
    "quote_revisions": QUOTE_REVISIONS_SQL,
    "recent_summary": RECENT_SUMMARY_SQL,
    "history_summary": HISTORY_SUMMARY_SQL,
    "history_range": HISTORY_RANGE_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "current_forecast": CURRENT_FORECAST_SQL,
    "actual_forecast_timeline": ACTUAL_FORECAST_TIMELINE_SQL,
    "forecast_headline": FORECAST_HEADLINE_SQL,
    "forecast_vs_actual": FORECAST_VS_ACTUAL_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "fetch_backlog": FETCH_BACKLOG_SQL,
    "batch_winner": BATCH_WINNER_SQL,
    "best_run": BEST_RUN_SQL,
    "training_gate": TRAINING_GATE_SQL,
    "register_winners": REGISTER_WINNERS_SQL,
    "production_lookup": PRODUCTION_LOOKUP_SQL,
    "registry_checks": REGISTRY_CHECKS_SQL,
    "promotion": PROMOTION_SQL,
    "model_rollback": MODEL_ROLLBACK_SQL,
    "registry_replay": REGISTRY_REPLAY_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "lag_matrix": LAG_MATRIX_SQL,
    "future_dates": FUTURE_DATES_SQL,
    "last_k_quotes": LAST_K_QUOTES_SQL,
    "moving_average_holdout": MOVING_AVERAGE_HOLDOUT_SQL,
    "moving_average_scores": MOVING_AVERAGE_SCORES_SQL,
    "seasonal_difference_holdout": SEASONAL_DIFFERENCE_HOLDOUT_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "daily_marts": DAILY_MARTS_SQL,
    "forecast_drift": FORECAST_DRIFT_SQL,
    "rollback_degraded": ROLLBACK_DEGRADED_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
}
