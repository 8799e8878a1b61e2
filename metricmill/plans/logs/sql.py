"""DuckDB reference SQL for the log queries, used to verify results in tests."""

from metricmill.sources.schemas import FEED, MESSAGES

_BOTH_LOGS = """(
    SELECT 'feed' AS log, user_id, time, loaded_at,
           action IS NULL OR action NOT IN ('view', 'like') AS is_suspect
    FROM feed_actions
    UNION ALL
    SELECT 'message', user_id, time, loaded_at, receiver_id IS NULL OR receiver_id <= 0
    FROM message_actions
)"""

EVENT_LOG_LOAD = f"""
SELECT log, time::DATE AS event_date, count(*) AS num_rows, count(DISTINCT user_id) AS num_users,
       count(*) FILTER (is_suspect) AS suspect_rows,
       min(time)::TIMESTAMP AS first_time, max(time)::TIMESTAMP AS last_time
FROM {_BOTH_LOGS} GROUP BY ALL
"""

LOG_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{log_name}' AS log, '{name}' AS column_name, '{data_type}' AS data_type,
               count(*) AS num_rows, count({name}) AS non_null,
               count(DISTINCT {name}) AS num_distinct
        FROM {table.name}"""
    for log_name, table in (("feed", FEED), ("message", MESSAGES))
    for name, data_type in table.types.items()
)

FEED_DISTINCT_EVENTS = """
SELECT user_id, time::TIMESTAMP AS time, action, exp_group, gender, age, os, source, country,
       count(*) AS copies, min(loaded_at)::TIMESTAMP AS first_loaded_at
FROM feed_actions GROUP BY ALL
"""

LATE_ARRIVAL_AUDIT = f"""
SELECT log, time::DATE AS event_date, count(*) AS num_rows,
       count(*) FILTER (loaded_at >= time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE)
           AS missed_alert,
       count(*) FILTER (loaded_at >= time::DATE + INTERVAL 35 HOUR) AS missed_report,
       count(*) FILTER (loaded_at >= time::DATE + INTERVAL 47 HOUR) AS missed_mart,
       count(*) FILTER (loaded_at < time) AS clock_ahead,
       floor(max(epoch_us(loaded_at) - epoch_us(time)) / 1e6)::BIGINT AS max_delay_seconds
FROM {_BOTH_LOGS} GROUP BY ALL
"""

TEMPLATED_SQL_QUERY = """
SELECT exp_group, user_id, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes, likes / nullif(views, 0) AS ctr
FROM feed_actions
WHERE exp_group IN (2, 3) AND time::DATE BETWEEN DATE '2023-02-23' AND DATE '2023-03-01'
GROUP BY 1, 2
"""

USER_LOG_CATALOG = """
SELECT log, user_id, count(*) AS num_rows, count(DISTINCT time::DATE)::INT AS active_days,
       nullif(max(pause), 0) // 1000000 AS longest_pause_seconds
FROM (
    SELECT *, epoch_us(time) - epoch_us(lag(time) OVER earlier) AS pause
    FROM (
        SELECT 'feed' AS log, user_id, time FROM feed_actions
        UNION ALL
        SELECT 'message', user_id, time FROM message_actions
    ) WINDOW earlier AS (PARTITION BY log, user_id ORDER BY time)
) GROUP BY log, user_id
"""
