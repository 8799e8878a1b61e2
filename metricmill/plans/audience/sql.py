"""DuckDB SQL reference implementations of the audience queries, used by the tests."""

from metricmill.plans.experiments.sql import normal_p_value_sql

_VIEWS = "count(*) FILTER (action = 'view')"
_LIKES = "count(*) FILTER (action = 'like')"

_ACTIVITY = """activity AS (
    SELECT 'feed' AS log, user_id, time::DATE AS date, action, os, source FROM feed_actions
    UNION ALL
    SELECT 'message', user_id, time::DATE, if(receiver_id > 0, 'message', 'n'), os, source
    FROM message_actions
), days AS (SELECT date, count(DISTINCT user_id) AS dau FROM activity GROUP BY date)"""

_FIRST_VISITS = """first_visits AS (
    SELECT user_id, time::DATE AS first_date, source FROM feed_actions
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1
)"""

_USER_WEEKS = """user_weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', time::DATE)::DATE AS week FROM feed_actions
)"""


def _unpivot_dimensions_sql(table: str, *dimensions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS dimension, {name}::VARCHAR AS dimension_value FROM {table}"
        for name in dimensions
    )


def _retention_sql(cohort_columns: str) -> str:
    return f"""
    WITH {_FIRST_VISITS},
    members AS (
        SELECT *, count(*) OVER (PARTITION BY {cohort_columns}) AS cohort_users
        FROM (SELECT user_id, first_date AS cohort_date, source FROM first_visits)
    )
    SELECT {cohort_columns}, (time::DATE - cohort_date)::INT AS day_n, cohort_users,
           count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
    FROM members JOIN (SELECT user_id, time FROM feed_actions) USING (user_id)
    GROUP BY {cohort_columns}, day_n, cohort_users"""


ACTIVE_USERS_BY_PERIOD = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', time::DATE)::DATE AS period_start,
               count(DISTINCT user_id) AS active_users, {_VIEWS} AS views, {_LIKES} AS likes,
               likes / nullif(views, 0) AS ctr
        FROM feed_actions GROUP BY 2"""
    for grain in ("day", "week", "month")
)

# Exact counts for validating the estimates from ``active_users_rollup_approx``.
EXACT_USERS_BY_COUNTRY = """
SELECT grain, period_start, country, count(*) AS num_actions,
       count(DISTINCT user_id) AS active_users
FROM (
    SELECT user_id, country, time::DATE AS day, date_trunc('week', time::DATE)::DATE AS week,
           date_trunc('month', time::DATE)::DATE AS month, min(time::DATE) OVER () AS "all"
    FROM feed_actions
) UNPIVOT (period_start FOR grain IN (day, week, month, "all"))
GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {_ACTIVITY}
SELECT d.date, d.dau, count(DISTINCT user_id) FILTER (a.date > d.date - 7) AS wau,
       count(DISTINCT user_id) AS mau, d.dau / mau AS stickiness
FROM days d JOIN (SELECT DISTINCT user_id, date FROM activity) a
  ON a.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date, d.dau
"""

INTRADAY_COMPARISON = f"""
WITH events AS (
    SELECT *, time = min(time) OVER (PARTITION BY user_id) AS is_first,
           time_bucket(INTERVAL 15 MINUTE, time::TIMESTAMP) AS ts
    FROM feed_actions
), quarters AS (
    SELECT ts, count(DISTINCT user_id) AS users, {_VIEWS} AS views, {_LIKES} AS likes,
           likes / nullif(views, 0) AS ctr,
           count(DISTINCT user_id) FILTER (is_first) AS new_users,
           count(DISTINCT user_id) FILTER (os = 'iOS') AS ios_users,
           count(DISTINCT user_id) FILTER (os = 'Android') AS android_users,
           count(DISTINCT user_id) FILTER (source = 'ads') AS ads_users,
           count(DISTINCT user_id) FILTER (source = 'organic') AS organic_users
    FROM range(TIMESTAMP '2023-04-03', TIMESTAMP '2023-04-11', INTERVAL 15 MINUTE) grid(ts)
    LEFT JOIN events USING (ts) GROUP BY ts
)
SELECT strftime(ts, '%H:%M') AS hm, metric,
       max(value) FILTER (ts::DATE = DATE '2023-04-10') AS today,
       max(value) FILTER (ts::DATE = DATE '2023-04-09') AS yesterday,
       max(value) FILTER (ts::DATE = DATE '2023-04-03') AS week_ago
FROM quarters UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ts))))
WHERE hm <= '19:00' GROUP BY ALL
"""

APP_ACTIVITY_LOG = f"""
WITH {_ACTIVITY}
SELECT log, user_id, date, action, os, source, dau FROM activity JOIN days USING (date)
"""

APP_ACTIVITY_SLICES = f"""
WITH {_ACTIVITY}
SELECT date, dimension, dimension_value, count(DISTINCT user_id) AS num_users,
       count(*) AS num_actions, dau, round_even(num_actions / dau * 100, 0) / 100 AS per_user
FROM ({_unpivot_dimensions_sql("activity", "action", "os", "source")}) JOIN days USING (date)
GROUP BY date, dimension, dimension_value, dau
"""

ACTIVITY_CUBE = f"""
WITH {_ACTIVITY}
SELECT date,
       ['action+os+source', 'action+os', 'action+source', 'action', 'os+source', 'os', 'source',
        'all'][1 + grouping(action, os, source)] AS sliced_by,
       action, os, source, count(DISTINCT user_id) AS num_users, count(*) AS num_actions,
       round_even(num_actions / dau * 100, 0) / 100 AS per_user
FROM activity JOIN days USING (date) GROUP BY date, dau, CUBE (action, os, source)
"""

TOP_ACTIVE_USERS = f"""
WITH {_ACTIVITY}
SELECT log, date,
       (row_number() OVER (PARTITION BY log, date ORDER BY num_actions DESC, user_id))::INT
           AS place,
       user_id, num_actions,
       num_actions / sum(num_actions) OVER (PARTITION BY log, date) AS action_share
FROM (SELECT log, date, user_id, count(*) AS num_actions FROM activity GROUP BY ALL)
QUALIFY place <= 5
"""

AUDIENCE_BREAKDOWN = f"""
SELECT dimension, dimension_value, count(DISTINCT user_id) AS num_users,
       num_users / (SELECT count(DISTINCT user_id) FROM feed_actions) AS user_share,
       {_VIEWS} AS views, {_LIKES} AS likes
FROM ({_unpivot_dimensions_sql("feed_actions", "gender", "age", "os", "source", "country")})
GROUP BY dimension, dimension_value
"""

SERVICE_OVERLAP = f"""
WITH {_ACTIVITY}
SELECT CASE WHEN user_id NOT IN (SELECT user_id FROM message_actions) THEN 'feed_only'
            WHEN user_id NOT IN (SELECT user_id FROM feed_actions) THEN 'messenger_only'
            ELSE 'both' END AS segment,
       dimension, dimension_value, count(DISTINCT user_id) AS num_users,
       count(*) FILTER (log = 'feed') AS feed_rows,
       count(*) FILTER (log = 'message') AS message_rows
FROM ({_unpivot_dimensions_sql("activity", "os", "source")} UNION ALL SELECT *, 'all', 'all' FROM activity)
GROUP BY 1, 2, 3
"""

AUDIENCE_DROP_SEGMENTS = """
WITH segments AS (
    SELECT ['os_country', 'os', 'country'][1 + grouping(os, country)] AS level, os, country,
           count(DISTINCT user_id) FILTER (time::DATE = DATE '2023-03-21') AS day_users,
           count(DISTINCT (user_id, time::DATE)) FILTER (time::DATE < DATE '2023-03-21') AS visits
    FROM feed_actions WHERE time::DATE BETWEEN DATE '2023-03-14' AND DATE '2023-03-21'
    GROUP BY GROUPING SETS ((os), (country), (os, country))
)
SELECT level, os, country, day_users, visits / 7 AS baseline_users,
       visits / 7 - day_users AS lost_users,
       (rank() OVER (PARTITION BY level ORDER BY visits - 7 * day_users DESC))::INT AS loss_rank
FROM segments
"""

NEW_USERS_DAILY = f"""
WITH {_FIRST_VISITS}
SELECT first_date, source, count(*) AS new_users,
       (sum(count(*)) OVER (PARTITION BY source ORDER BY first_date))::BIGINT AS total_users
FROM first_visits GROUP BY first_date, source
"""

COHORT_RETENTION = _retention_sql("cohort_date")

COHORT_RETENTION_BY_SOURCE = _retention_sql("cohort_date, source")

CAMPAIGN_RETENTION = f"""
WITH {_FIRST_VISITS}
SELECT first_date, count(DISTINCT user_id) AS acquired,
       count(DISTINCT user_id) FILTER (time::DATE >= first_date + 30) AS retained,
       retained / acquired AS retention,
       (SELECT max(time::DATE) FROM feed_actions) >= first_date + 30 AS matured
FROM first_visits JOIN feed_actions USING (user_id)
WHERE first_visits.source = 'ads' GROUP BY first_date
"""

WEEKLY_STATUSES = f"""
WITH {_USER_WEEKS}
SELECT coalesce(this.week, last.week + 7) AS this_week,
       CASE WHEN last.week IS NULL THEN 'new' WHEN this.week IS NULL THEN 'gone'
            ELSE 'retained' END AS status,
       sum(if(this.week IS NULL, -1, 1))::BIGINT AS num_users
FROM user_weeks this FULL JOIN user_weeks last
  ON this.user_id = last.user_id AND this.week = last.week + 7
GROUP BY 1, 2
"""

WEEKLY_LIFECYCLE = f"""
FROM ({WEEKLY_STATUSES}) WHERE this_week BETWEEN DATE '2023-01-30' AND DATE '2023-04-03'
"""

USER_WEEK_CALENDAR = f"""
WITH {_USER_WEEKS},
streaks AS (
    SELECT *, week - 7 * (row_number() OVER (PARTITION BY user_id ORDER BY week))::INT AS streak
    FROM user_weeks
)
SELECT user_id, string_agg(week::VARCHAR, ',' ORDER BY week) AS weeks, count(*)::INT AS num_weeks,
       (count(*) - count(DISTINCT streak))::INT AS retained_weeks,
       (count(DISTINCT streak) - 1)::INT AS comebacks, max(length)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, streak) AS length FROM streaks)
GROUP BY user_id
"""

MESSENGER_CONTACT_GROUPS = """
WITH RECURSIVE wrote AS (
    SELECT user_id AS a, receiver_id AS b FROM message_actions
    WHERE receiver_id > 0 AND receiver_id <> user_id
), contacts AS (SELECT a, b FROM wrote INTERSECT SELECT b, a FROM wrote),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM message_actions
    UNION
    SELECT b, origin FROM reached JOIN contacts ON a = user_id WHERE origin < b
)
SELECT user_id, (SELECT count(*) FROM contacts WHERE a = user_id) AS contacts, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
"""

APP_SESSIONS = """
WITH activity AS (
    SELECT user_id, time, action, true AS in_feed FROM feed_actions
    UNION ALL
    SELECT user_id, time, NULL, false FROM message_actions
), paused AS (
    SELECT *, epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY user_id ORDER BY time) AS gap
    FROM activity
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY time) AS ended
    FROM paused
)
SELECT user_id, (ended + 1)::INT AS session_no, min(time)::TIMESTAMP AS session_start,
       max(time)::TIMESTAMP AS session_end, count(*) FILTER (in_feed) AS feed_rows,
       count(*) FILTER (NOT in_feed) AS message_rows, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes
FROM numbered GROUP BY 1, 2
"""

SERVICE_ADOPTION_FUNNEL = """
WITH sent AS (FROM message_actions WHERE receiver_id > 0 AND receiver_id <> user_id),
viewed AS (SELECT user_id, min(time) AS t1 FROM feed_actions WHERE action = 'view' GROUP BY 1),
liked AS (
    SELECT user_id, min(time) AS t2 FROM feed_actions JOIN viewed USING (user_id)
    WHERE action = 'like' AND time >= t1 GROUP BY 1
), wrote AS (
    SELECT user_id, min(time) AS t3 FROM sent JOIN liked USING (user_id) WHERE time >= t2 GROUP BY 1
), answered AS (
    SELECT w.user_id, min(back.time) AS t4
    FROM wrote w JOIN sent own ON own.user_id = w.user_id
    JOIN sent back ON back.user_id = own.receiver_id AND back.receiver_id = w.user_id
    WHERE own.time BETWEEN t3 AND back.time GROUP BY 1
), waits AS (
    SELECT date_trunc('week', t1::DATE)::DATE AS cohort_week, unnest([1, 2, 3, 4]) AS step,
           (epoch_us(unnest([t1, t2, t3, t4])) - epoch_us(t1)) / 1e6 AS waited
    FROM viewed LEFT JOIN liked USING (user_id) LEFT JOIN wrote USING (user_id)
    LEFT JOIN answered USING (user_id)
)
SELECT cohort_week, step, count(waited) AS num_users, count(waited) / count(*) AS conversion,
       median(waited) AS median_seconds
FROM waits GROUP BY 1, 2
"""


def _survival_sql(cohort_expr: str) -> str:
    """Build CTEs for per-source survival ``curves`` and log-rank ``tests`` within each cohort."""
    return f"""{_FIRST_VISITS}, stays AS (
    SELECT {cohort_expr} AS cohort, source, last_date <= '2023-04-03' AS is_lost,
           (least(last_date, DATE '2023-04-03') - first_date)::INT AS days
    FROM first_visits
    JOIN (SELECT user_id, max(time)::DATE AS last_date FROM feed_actions GROUP BY 1) USING (user_id)
    WHERE source IN ('ads', 'organic') AND first_date <= '2023-04-03'
), steps AS (
    SELECT cohort, source, day_n, count(*) AS at_risk,
           count(*) FILTER (days = day_n AND is_lost) AS lost,
           count(*) FILTER (days = day_n AND NOT is_lost) AS censored
    FROM stays JOIN (SELECT DISTINCT cohort, days AS day_n FROM stays) USING (cohort)
    WHERE days >= day_n GROUP BY ALL
), curves AS (
    SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY cohort, source ORDER BY day_n) survival
    FROM steps WHERE lost + censored > 0
), tests AS (
    SELECT *, {normal_p_value_sql("sqrt(chi2)")} AS p_value FROM (
        SELECT cohort, pow(sum(d1 - d * n1 / n), 2)
               / nullif(sum(d * n1 * (n - n1) * (n - d) / nullif(n * n * (n - 1), 0)), 0) AS chi2
        FROM (
            SELECT cohort, sum(at_risk) AS n, sum(if(source = 'ads', at_risk, 0)) AS n1,
                   sum(lost) AS d, sum(if(source = 'ads', lost, 0)) AS d1
            FROM steps GROUP BY cohort, day_n
        ) GROUP BY cohort
    )
)"""


USER_SURVIVAL_ANALYSIS = f"""
WITH {_survival_sql("'all'")}
SELECT * EXCLUDE cohort FROM curves JOIN tests USING (cohort)
"""

CAMPAIGN_LIFETIMES = f"""
WITH {_survival_sql("date_trunc('week', first_date)::DATE")}, totals AS (
    SELECT cohort, source, max(at_risk) AS subjects, sum(lost)::BIGINT AS lost,
           min(day_n) FILTER (survival < 0.5 + 1e-12) AS median
    FROM curves GROUP BY ALL
), areas AS (
    SELECT cohort, source, sum(coalesce(survival, 1)) AS restricted_mean
    FROM (SELECT cohort, source, unnest(range(28)) AS day_n FROM totals)
    ASOF LEFT JOIN curves USING (cohort, source, day_n) GROUP BY ALL
)
SELECT cohort AS cohort_week, source, subjects, lost, median, restricted_mean, chi2, p_value
FROM totals JOIN areas USING (cohort, source) JOIN tests USING (cohort)
"""
