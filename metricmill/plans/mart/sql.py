"""DuckDB SQL reference implementations of the mart queries, used to verify results in tests."""

_METRICS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def _feed_users_sql(feed: str) -> str:
    return f"""
    SELECT time::DATE AS event_date, user_id, gender, age, os,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM {feed} GROUP BY ALL"""


def _message_users_sql(messages: str, join_type: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT time::DATE AS event_date, user_id,
               max(gender) AS gender, max(age) AS age, max(os) AS os,
               count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM {messages} GROUP BY ALL
    ) {join_type} JOIN (
        SELECT time::DATE AS event_date, receiver_id AS user_id,
               count(*) AS messages_received, count(DISTINCT m.user_id) AS users_received
        FROM {messages} m WHERE receiver_id IS NOT NULL GROUP BY 1, 2
    ) USING (event_date, user_id)"""


def _user_days_sql(feed: str, messages: str) -> str:
    join_keys = ("event_date", "user_id", "gender", "age", "os")
    return f"""
    SELECT {", ".join(f"coalesce(f.{key}, m.{key}) AS {key}" for key in join_keys)},
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in _METRICS)}
    FROM ({_feed_users_sql(feed)}) f FULL JOIN ({_message_users_sql(messages, "INNER")}) m
      ON {" AND ".join(f"f.{key} IS NOT DISTINCT FROM m.{key}" for key in join_keys)}"""


def _mart_sql(condition: str) -> str:
    logs = (
        f"(FROM {log} WHERE {condition})" for log in ("feed_actions", "message_actions")
    )
    metrics = ", ".join(f"sum({name})::BIGINT AS {name}" for name in _METRICS)
    dimensions = " UNION ALL ".join(
        f"""SELECT event_date, '{name}' AS dimension, {name}::VARCHAR AS dimension_value, {metrics}
            FROM user_days GROUP BY ALL"""
        for name in ("gender", "age", "os")
    )
    return f"WITH user_days AS ({_user_days_sql(*logs)}) {dimensions}"


FEED_USER_DAY = _feed_users_sql("feed_actions")

MESSAGE_USER_DAY = f"""
SELECT event_date, user_id, gender, age, os,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received,
       coalesce(users_received, 0) AS users_received
FROM ({_message_users_sql("message_actions", "FULL")})
"""

USER_DAY_ACTIVITY = _user_days_sql("feed_actions", "message_actions")

DAILY_MART_LOAD = _mart_sql("time::DATE = DATE '2023-04-09'")

DAILY_MART_BACKFILL = _mart_sql("true")

DAILY_MART_LATE_UPSERT = f"""
SELECT coalesce(n.event_date, o.event_date) AS event_date,
       coalesce(n.dimension, o.dimension) AS dimension,
       coalesce(n.dimension_value, o.dimension_value) AS dimension_value,
       CASE WHEN o.views IS NULL THEN 'insert' WHEN n.views IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       {", ".join(f"n.{name}" for name in _METRICS)}
FROM ({_mart_sql("loaded_at < time::DATE + INTERVAL 47 HOUR")}) o FULL JOIN ({_mart_sql("true")}) n
  ON o.event_date = n.event_date AND o.dimension = n.dimension
 AND o.dimension_value IS NOT DISTINCT FROM n.dimension_value
WHERE {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in _METRICS)}
"""

MART_MESSAGE_COVERAGE = f"""
WITH users AS (
    SELECT *, messages_sent IS NOT NULL AS sends, messages_received IS NOT NULL AS receives
    FROM ({_message_users_sql("message_actions", "FULL")})
)
SELECT event_date,
       count(*) FILTER (sends AND receives) AS two_way_users,
       count(*) FILTER (NOT receives) AS send_only_users,
       count(*) FILTER (NOT sends) AS receive_only_users,
       coalesce(sum(messages_sent), 0)::BIGINT AS log_messages,
       coalesce(sum(messages_sent) FILTER (receives), 0)::BIGINT AS mart_sent,
       coalesce(sum(messages_received) FILTER (sends), 0)::BIGINT AS mart_received,
       mart_sent / nullif(log_messages, 0) AS sent_coverage
FROM users GROUP BY event_date
"""
