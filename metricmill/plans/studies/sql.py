"""DuckDB SQL reference implementations of the study queries, used to verify results in tests."""

from metricmill.plans.studies.bank import OVERDUE_FACTORS
from metricmill.plans.studies.property import APARTMENT_MEASURES

_PLAYS = """plays AS (
    SELECT * REPLACE (lower(trim(genre, ' ')) AS genre) FROM (SELECT DISTINCT * FROM track_plays)
    WHERE city IS NOT NULL AND trim(genre, ' ') <> ''
)"""

CITY_GENRE_PREFERENCES = f"""
WITH {_PLAYS}
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, genre))::INT AS place,
       genre, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share,
       sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER () AS overall_share
FROM plays GROUP BY city, genre QUALIFY place <= 10
"""

CITY_LISTENING_WEEK = f"""
WITH {_PLAYS},
genres AS (
    SELECT city, isodow(played_at)::INT AS day_of_week,
           ['night', 'morning', 'afternoon', 'evening'][1 + hour(played_at) // 6] AS day_part,
           genre, count(*) AS n
    FROM plays GROUP BY ALL
)
SELECT city, day_of_week, day_part, sum(n)::BIGINT AS plays,
       first(genre ORDER BY n DESC, genre) AS top_genre, max(n) / sum(n) AS top_genre_share
FROM genres GROUP BY ALL
"""

LOAN_OVERDUE_BY_FACTOR = " UNION ALL ".join(
    f"""SELECT '{factor}' AS factor, nullif(lower(trim({factor}::VARCHAR, ' ')), '') AS level,
               count(*) AS borrowers, sum(loan_overdue)::BIGINT AS overdue,
               avg(loan_overdue) AS overdue_rate,
               overdue_rate / (SELECT nullif(avg(loan_overdue), 0) FROM bank_customers
                               WHERE loan_overdue IN (0, 1)) AS lift
        FROM bank_customers WHERE loan_overdue IN (0, 1) GROUP BY level"""
    for factor in OVERDUE_FACTORS
)

_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(*) AS num_pairs,
               CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT price) > 1
                    THEN corr(x, price) END AS correlation
        FROM (SELECT DISTINCT listing_id, {feature}::DOUBLE AS x, price FROM property_listings)
        WHERE isfinite(x) AND isfinite(price) AND price > 0"""
    for feature in APARTMENT_MEASURES
)

LISTING_PRICE_CORRELATIONS = f"""
SELECT *, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature))::INT AS place
FROM ({_CORRELATIONS})
"""

_BILLS = """bills AS (
    SELECT *, greatest(minutes - included_minutes, 0) * minute_price AS call_charge,
           greatest(sms - included_sms, 0) * sms_price AS sms_charge,
           greatest(megabytes - included_mb, 0) * mb_price AS data_charge
    FROM (
        SELECT subscriber_id, date_trunc('month', used_at::DATE)::DATE AS month,
               sum(if(kind = 'call', quantity, 0))::BIGINT AS minutes,
               sum(if(kind = 'sms', quantity, 0))::BIGINT AS sms,
               sum(if(kind = 'data', quantity, 0))::BIGINT AS megabytes
        FROM (SELECT DISTINCT * FROM mobile_usage)
        WHERE kind IN ('call', 'sms', 'data') AND quantity >= 0 GROUP BY ALL
    ) JOIN mobile_subscribers USING (subscriber_id) JOIN mobile_plans USING (plan_id)
)"""

SUBSCRIBER_MONTHLY_BILLS = f"""
WITH {_BILLS}
SELECT subscriber_id, month, plan_id, minutes, sms, megabytes,
       call_charge + sms_charge + data_charge AS overage_cents,
       overage_cents + monthly_fee AS total_cents
FROM bills
"""

PLAN_REVENUE = f"""
WITH {_BILLS}
SELECT plan_id, p.plan_name, count(DISTINCT subscriber_id) AS subscribers, count(month) AS bills,
       coalesce(sum(b.monthly_fee), 0)::BIGINT AS fee_cents,
       coalesce(sum(call_charge), 0)::BIGINT AS call_cents,
       coalesce(sum(sms_charge), 0)::BIGINT AS sms_cents,
       coalesce(sum(data_charge), 0)::BIGINT AS data_cents,
       fee_cents + call_cents + sms_cents + data_cents AS total_cents,
       total_cents / nullif(count(month), 0) AS cents_per_bill
FROM mobile_plans p LEFT JOIN bills b USING (plan_id) GROUP BY 1, 2
"""

_TAXI_SERIES = """grid AS (
    SELECT zone_id,
           unnest(range(TIMESTAMP '2023-01-30', TIMESTAMP '2023-04-11', INTERVAL 1 HOUR)) hour_start
    FROM (SELECT DISTINCT zone_id FROM taxi_orders WHERE zone_id IS NOT NULL)
), series AS (
    SELECT zone_id, hour_start, count(DISTINCT order_id) AS orders
    FROM grid LEFT JOIN (
        SELECT *, date_trunc('hour', ordered_at::TIMESTAMP) AS hour_start FROM taxi_orders
    ) USING (zone_id, hour_start) GROUP BY ALL
)"""

TAXI_DEMAND_DECOMPOSITION = f"""
WITH {_TAXI_SERIES}, trends AS (
    SELECT *, 24 * isodow(hour_start) + hour(hour_start) AS phase,
           (sum(orders) OVER week - (lag(orders, 84) OVER week + lead(orders, 84) OVER week) / 2)
               / 168 AS trend
    FROM series WINDOW week AS (
        PARTITION BY zone_id ORDER BY hour_start ROWS BETWEEN 84 PRECEDING AND 84 FOLLOWING
    )
), pattern AS (
    SELECT zone_id, phase,
           avg(orders - trend) - avg(avg(orders - trend)) OVER (PARTITION BY zone_id) AS seasonal
    FROM trends GROUP BY zone_id, phase
)
SELECT zone_id, hour_start, orders, trend, seasonal, orders - trend - seasonal AS residual
FROM trends JOIN pattern USING (zone_id, phase)
"""

TAXI_HOURLY_FEATURES = f"""
WITH {_TAXI_SERIES}
SELECT *, hour(hour_start)::INT AS hour_of_day, isodow(hour_start)::INT AS day_of_week,
       lag(orders, 1) OVER past AS lag_1, lag(orders, 24) OVER past AS lag_24,
       lag(orders, 168) OVER past AS lag_168,
       if(count(*) OVER past = 24, avg(orders) OVER past, NULL) AS mean_24
FROM series
WINDOW past AS (PARTITION BY zone_id ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

COMMENT_TFIDF = r"""
WITH counts AS (
    SELECT comment_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (
        SELECT comment_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]{2,}')) AS term
        FROM shop_comments
    ) GROUP BY comment_id, term
), weighted AS (
    SELECT *, tf * (ln((SELECT 1 + count(*) FROM shop_comments) / (1 + df)) + 1) AS raw FROM counts
)
SELECT comment_id, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY comment_id)) AS weight
FROM weighted
"""
