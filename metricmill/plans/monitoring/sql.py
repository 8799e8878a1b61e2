"""DuckDB SQL reference implementations of the monitoring queries, used by the tests."""

_QUARTER = "time_bucket(INTERVAL 15 MINUTE, time::TIMESTAMP)"


def _feed_quarters_sql(condition: str) -> str:
    return f"""
    SELECT {_QUARTER} AS ts, count(DISTINCT user_id) AS users_feed,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           round_even(likes / nullif(views, 0) * 10000, 0) / 10000 AS ctr
    FROM feed_actions WHERE {condition} GROUP BY 1"""


def _message_quarters_sql(condition: str) -> str:
    return f"""
    SELECT {_QUARTER} AS ts, count(DISTINCT user_id) AS num_users,
           count(receiver_id) AS num_messages
    FROM message_actions WHERE {condition} GROUP BY 1"""


def series_sql(condition: str) -> str:
    """Build SQL for the six metric series over the log rows matching ``condition``."""
    return " UNION ALL ".join(
        f"""SELECT metric, ts, value::DOUBLE AS value FROM ({build_sql(condition)})
            UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ts))))"""
        for build_sql in (_feed_quarters_sql, _message_quarters_sql)
    )


def bands_sql(
    series: str, by: str = "metric", a: int = 5, n: int = 4, ahead: int = 0
) -> str:
    """Build SQL that adds quartiles, bounds, ``is_alert`` and ``deviation_pct`` to a series."""
    return f"""
    SELECT *, coalesce(value < low - 1e-9 OR value > up + 1e-9, false) AS is_alert FROM (
        SELECT *, avg(q25 - {a} * (q75 - q25)) OVER near AS low,
               avg(q75 + {a} * (q75 - q25)) OVER near AS up,
               (1 - value / nullif(lag(value) OVER near, 0)) * 100 AS deviation_pct
        FROM (
            SELECT *,
                   if(count(value) OVER past = {n}, quantile_cont(value, 0.25) OVER past, NULL) q25,
                   if(count(value) OVER past = {n}, quantile_cont(value, 0.75) OVER past, NULL) q75
            FROM ({series})
            WINDOW past AS (
                PARTITION BY {by} ORDER BY ts ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING
            )
        )
        WINDOW near AS (
            PARTITION BY {by} ORDER BY ts ROWS BETWEEN {n // 2} PRECEDING AND {ahead} FOLLOWING
        )
    )"""


_WHOLE_SERIES = series_sql("true")
_RECENT_SERIES = series_sql(
    "time >= TIMESTAMP '2023-04-09' AND time < TIMESTAMP '2023-04-10 19:15'"
)

MONITORING_METRICS_15M = f"""
SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, * EXCLUDE (ts)
FROM ({_feed_quarters_sql("true")}) FULL JOIN ({_message_quarters_sql("true")}) USING (ts)
"""

ANOMALY_ALERT_CHECK = f"""
SELECT metric, ts, value, low, up, is_alert, deviation_pct FROM ({bands_sql(_RECENT_SERIES)})
QUALIFY ts = max(ts) OVER (PARTITION BY metric)
"""

IQR_BANDS = f"""
SELECT metric, ts, value, q25, q75, q75 - q25 AS iqr, low, up
FROM ({bands_sql(_WHOLE_SERIES, ahead=1)})
"""

ALERT_HISTORY_REPLAY = f"""
SELECT metric, ts, value, low, up, deviation_pct,
       concat_ws(' ', metric, strftime(ts, '%Y-%m-%d %H:%M'), format('{{:,.2f}}', value)) AS caption
FROM ({bands_sql(_WHOLE_SERIES)}) WHERE is_alert
"""

ALERT_THRESHOLD_SWEEP = f"WITH series AS ({_WHOLE_SERIES}) " + " UNION ALL ".join(
    f"""SELECT metric, {a} AS a, {n} AS n, count(value + up) AS judged,
               count(*) FILTER (is_alert) AS alerts
        FROM ({bands_sql("FROM series", a=a, n=n)}) GROUP BY metric"""
    for a in (2, 3, 5)
    for n in (4, 8, 16)
)

SEGMENT_ALERT_REPLAY = f"""
WITH counts AS (
    SELECT country, os, {_QUARTER} AS ts, count(*) FILTER (action = 'view') AS views
    FROM feed_actions WHERE time::DATE BETWEEN DATE '2023-01-30' AND DATE '2023-04-10' GROUP BY ALL
), zeros AS (
    SELECT country, os,
           unnest(range(TIMESTAMP '2023-01-30', TIMESTAMP '2023-04-11', INTERVAL 15 MINUTE)), 0
    FROM (SELECT DISTINCT country, os FROM counts)
), series AS (
    SELECT country, os, ts, sum(views)::DOUBLE AS value
    FROM (FROM counts UNION ALL FROM zeros) GROUP BY ALL
)
SELECT country, os, ts::DATE AS date, count(*) FILTER (value > up) AS spikes,
       count(*) FILTER (value < low) AS drops, min(ts) AS first_alert
FROM ({bands_sql("FROM series", by="country, os")}) WHERE is_alert GROUP BY ALL
"""

OUTAGE_INTERVALS = f"""
WITH quarters AS (
    SELECT 'feed' AS log, {_QUARTER} AS ts, count(*) AS num_rows FROM feed_actions GROUP BY 2
    UNION ALL
    SELECT 'message', {_QUARTER}, count(*) FROM message_actions GROUP BY 2
), gaps AS (
    SELECT log, ts + INTERVAL 15 MINUTE AS gap_start,
           lead(ts) OVER (PARTITION BY log ORDER BY ts) AS gap_end, num_rows
    FROM quarters QUALIFY gap_end > gap_start
)
SELECT log, gap_start, gap_end, date_diff('minute', gap_start, gap_end) // 15 AS silent_quarters,
       num_rows AS rows_before,
       NOT EXISTS (FROM quarters WHERE ts >= gap_start AND ts < gap_end) AS both_silent
FROM gaps
"""
