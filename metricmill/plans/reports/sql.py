"""DuckDB SQL reference implementations of the report queries, used by the tests."""

from metricmill.plans.audience.sql import APP_ACTIVITY_SLICES, WEEKLY_STATUSES


def _pct_change_sql(value: str, previous: str) -> str:
    return f"round_even(({value} / nullif({previous}, 0) * 100 - 100) * 100, 0) / 100"


FEED_DAILY_KPIS = """
SELECT time::DATE AS date, count(DISTINCT user_id) AS dau,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
       round_even(likes / nullif(views, 0) * 100 * 1000, 0) / 1000 AS ctr_pct,
       count(DISTINCT user_id) FILTER (source = 'ads') AS ads_traffic,
       count(DISTINCT user_id) FILTER (source = 'organic') AS organic_traffic,
       count(DISTINCT user_id) FILTER (os = 'iOS') AS ios_users,
       count(DISTINCT user_id) FILTER (os = 'Android') AS android_users
FROM feed_actions GROUP BY 1
"""

_KPI_CHANGES = f"""
WITH series AS (
    FROM (SELECT date, COLUMNS(* EXCLUDE (date))::DOUBLE FROM ({FEED_DAILY_KPIS}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (date))))
)
SELECT s.date, s.metric, s.value, {_pct_change_sql("s.value", "p.value")} AS change_pct
FROM series s LEFT JOIN series p ON p.metric = s.metric AND p.date = s.date - 1
"""

FEED_DAILY_REPORT = f"""
SELECT date, metric, value, CASE WHEN date = DATE '2023-04-09' THEN change_pct END AS change_pct
FROM ({_KPI_CHANGES}) WHERE date BETWEEN DATE '2023-04-03' AND DATE '2023-04-09'
"""

REPORT_DIGEST_ARCHIVE = f"""
SELECT DISTINCT time::DATE AS date, 0 AS line_no, strftime(time::DATE, '%d-%m-%Y') AS line
FROM feed_actions
UNION ALL
SELECT date, line_no,
       label || ' ' || coalesce(CASE WHEN metric = 'ctr_pct' THEN printf('%.3f%%', value)
                                     ELSE value::BIGINT::VARCHAR END, 'n/a')
       || ' (' || coalesce(printf('%.2f', if(change_pct = 0, 0, change_pct)), 'n/a') || ')'
FROM ({_KPI_CHANGES}) JOIN (
    VALUES (1, 'dau', 'DAU'), (2, 'likes', 'Likes'), (3, 'views', 'Views'), (4, 'ctr_pct', 'CTR'),
           (5, 'ads_traffic', 'Ads traffic'), (6, 'organic_traffic', 'Organic traffic'),
           (7, 'ios_users', 'iOS users'), (8, 'android_users', 'Android users')
) kpis(line_no, metric, label) USING (metric)
"""

COUNTRY_KPI_CHANGES = f"""
WITH series AS (
    FROM (SELECT time::DATE AS date, country, count(DISTINCT user_id) AS dau,
                 count(*) FILTER (action = 'view') AS views,
                 count(*) FILTER (action = 'like') AS likes
          FROM feed_actions GROUP BY ALL)
    UNPIVOT (value FOR metric IN (dau, views, likes))
)
SELECT s.date, s.country, s.metric, s.value,
       {_pct_change_sql("s.value", "d.value")} AS day_change_pct,
       {_pct_change_sql("s.value", "w.value")} AS week_change_pct
FROM series s
LEFT JOIN series d
  ON d.metric = s.metric AND d.country IS NOT DISTINCT FROM s.country AND d.date = s.date - 1
LEFT JOIN series w
  ON w.metric = s.metric AND w.country IS NOT DISTINCT FROM s.country AND w.date = s.date - 7
"""

APP_DAILY_REPORT = f"""
WITH week AS (
    FROM ({APP_ACTIVITY_SLICES}) WHERE date BETWEEN DATE '2023-04-03' AND DATE '2023-04-09'
)
SELECT dimension AS section, date, dimension_value AS label, num_users, num_actions, dau,
       per_user AS ratio
FROM week
UNION ALL
SELECT 'ctr', date, 'ctr', NULL, NULL, NULL,
       round_even(coalesce(sum(num_actions) FILTER (dimension_value = 'like'), 0)
                  / sum(num_actions) FILTER (dimension_value = 'view') * 1000, 0) / 1000
FROM week WHERE dimension = 'action' AND dimension_value <> 'message' GROUP BY date
UNION ALL
SELECT 'lifecycle', this_week, status, num_users, NULL, NULL, NULL
FROM ({WEEKLY_STATUSES}) WHERE this_week BETWEEN DATE '2023-02-09' AND DATE '2023-04-05'
"""
