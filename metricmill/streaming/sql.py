"""DuckDB reference queries that tests use to verify the streaming jobs' final results."""

from metricmill.plans.experiments.sql import EXPERIMENT_CTR_TESTS
from metricmill.plans.mart.sql import DAILY_MART_BACKFILL
from metricmill.plans.monitoring.sql import bands_sql, series_sql

_BOTH_LOGS = """(
    SELECT 'feed' AS log, user_id, time, source, loaded_at FROM feed_actions
    UNION ALL
    SELECT 'message', user_id, time, source, loaded_at FROM message_actions
)"""

_QUARTER_END = "time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE"

STREAM_METRICS_15M = series_sql("loaded_at::DATE - time::DATE <= 1")

STREAM_SETTLED_METRICS = series_sql(f"loaded_at < {_QUARTER_END} + INTERVAL 5 DAY")

STREAM_ANOMALY_ALERTS = f"""
SELECT metric, ts, value, low, up, deviation_pct
FROM ({bands_sql(series_sql(f"loaded_at < {_QUARTER_END}"))}) WHERE is_alert
"""

STREAM_OUTAGE_NOTICES = f"""
WITH quarters AS (
    SELECT log, time_bucket(INTERVAL 15 MINUTE, time)::TIMESTAMP AS ts,
           count(DISTINCT user_id) AS users
    FROM {_BOTH_LOGS} WHERE loaded_at < {_QUARTER_END} GROUP BY ALL
)
SELECT log, lag(ts) OVER in_order + INTERVAL 15 MINUTE AS gap_start, ts AS gap_end,
       date_diff('minute', gap_start, gap_end) // 15 AS silent_quarters,
       lag(users) OVER in_order AS users_before, users AS users_after
FROM quarters WINDOW in_order AS (PARTITION BY log ORDER BY ts)
QUALIFY users_before * silent_quarters >= 20
"""

STREAM_DAILY_MART = DAILY_MART_BACKFILL

STREAM_EXPERIMENT_MONITOR = EXPERIMENT_CTR_TESTS

STREAM_USER_LIFESPAN = f"""
SELECT user_id, min(time)::TIMESTAMP AS first_time, max(time)::TIMESTAMP AS last_time,
       first(source ORDER BY time, source NULLS LAST) AS first_source,
       count(*) FILTER (log = 'feed') AS feed_rows,
       count(*) FILTER (log = 'message') AS message_rows
FROM {_BOTH_LOGS} GROUP BY user_id
"""

# The exact counts that ``stream_active_users_approx`` approximates.
EXACT_USERS_BY_SERVICE = f"""
SELECT time::DATE AS date, coalesce(log, 'app') AS service, count(*) AS num_actions,
       count(DISTINCT user_id) AS active_users
FROM {_BOTH_LOGS} GROUP BY date, ROLLUP (log)
"""

STREAM_MISSED_ROWS = f"""
SELECT log, time::DATE AS event_date, count(*) AS num_rows
FROM {_BOTH_LOGS} WHERE loaded_at::DATE - time::DATE > 1 GROUP BY ALL
"""

STREAM_REPLY_MONITOR = """
WITH sent AS (
    SELECT DISTINCT user_id, receiver_id, time::TIMESTAMP AS time FROM message_actions
    WHERE receiver_id > 0 AND receiver_id <> user_id
      AND abs(epoch_us(loaded_at) - epoch_us(time)) <= 3600000000
), waits AS (
    SELECT m.time, (epoch_us(min(a.time)) - epoch_us(m.time)) / 1e6 AS wait
    FROM sent m LEFT JOIN sent a
      ON a.user_id = m.receiver_id AND a.receiver_id = m.user_id
     AND a.time > m.time AND a.time <= m.time + INTERVAL 1 HOUR
    GROUP BY m.user_id, m.receiver_id, m.time
)
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(*) AS messages, count(wait) AS answered,
       avg(wait) AS mean_wait_seconds
FROM waits GROUP BY ts
"""
