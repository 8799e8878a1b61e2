"""DuckDB SQL for the model queries that do not depend on a fitted model."""

from collections.abc import Mapping, Sequence

from metricmill.plans.defaults import TRAINING_CUTOFF
from metricmill.plans.studies.property import APARTMENT_MEASURES

_NUMBERS = {
    "churn": ("age", "income", "balance", "credit_score", "products", "tenure_years"),
    "price": APARTMENT_MEASURES,
}
_LEVELS = {
    "churn": ("city", "family_status", "education", "is_active"),
    "price": ("locality",),
}


def _unpivot_sql(columns: Mapping[str, Sequence[str]], value: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}', '{name}', is_old, {value.format(name)} FROM {model}_rows"
        for model, names in columns.items()
        for name in names
    )


MODEL_INPUT_DRIFT = f"""
WITH churn_rows AS (
    SELECT *, (churned IN (0, 1) AND customer_id % 5 <> 0) IS TRUE AS is_old FROM bank_customers
), price_rows AS (
    SELECT DISTINCT *,
           (price > 0 AND isfinite(price) AND posted_on < '{TRAINING_CUTOFF}') IS TRUE AS is_old
    FROM property_listings
), numbers(model, feature, is_old, x) AS (
    {_unpivot_sql(_NUMBERS, "if(isfinite({0}::DOUBLE), {0}::DOUBLE, NULL)")}
), ranked AS (
    SELECT model, feature, x,
           10 * (rank() OVER upward - 1 + count(*) OVER upward)
               // (2 * count(*) OVER (PARTITION BY model, feature)) AS bin
    FROM numbers WHERE is_old AND x IS NOT NULL
    WINDOW upward AS (PARTITION BY model, feature ORDER BY x)
), edges AS (
    SELECT model, feature, bin, min(x) AS low FROM ranked GROUP BY ALL
), binned AS (
    SELECT model, feature, is_old, if(x IS NULL, NULL, coalesce(
        (SELECT max(bin) FROM edges WHERE model = n.model AND feature = n.feature AND low <= x),
        (SELECT min(bin) FROM edges WHERE model = n.model AND feature = n.feature),
        0))::VARCHAR AS bin
    FROM numbers n
    UNION ALL {_unpivot_sql(_LEVELS, "{0}::VARCHAR")}
), counts AS (
    SELECT model, feature, bin, count(*) FILTER (is_old) AS a, count(*) FILTER (NOT is_old) AS b
    FROM binned GROUP BY ALL
), shares AS (
    SELECT *, (a + 0.5) / sum(a + 0.5) OVER own AS p, (b + 0.5) / sum(b + 0.5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY model, feature)
), measured AS (
    SELECT model, feature, sum(a)::BIGINT AS old_rows, sum(b)::BIGINT AS new_rows,
           sum(if(bin IS NULL, a, 0)) / old_rows AS old_missing_share,
           sum(if(bin IS NULL, b, 0)) / nullif(new_rows, 0) AS new_missing_share,
           sum(if(bin IS NOT NULL AND a = 0, b, 0)) / nullif(new_rows, 0) AS unseen_share,
           if(new_rows > 0, sum((q - p) * ln(q / p)), NULL) AS psi,
           (count(*) - 1) * (1 / old_rows + 1 / nullif(new_rows, 0)) AS noise
    FROM shares GROUP BY model, feature HAVING sum(a) > 0
)
SELECT *, CASE WHEN psi - noise < 0.1 THEN 'stable' WHEN psi - noise < 0.25 THEN 'shifted'
               WHEN psi - noise >= 0.25 THEN 'changed' END AS status
FROM measured
"""
