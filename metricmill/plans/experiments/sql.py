"""DuckDB reference SQL for the experiment queries, used to verify results in tests.

DuckDB has neither distribution functions nor XXH64. Tail probabilities are integrated numerically,
and queries that use hashing or random sampling are tested against Python instead.
"""

_COUNTS = "count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views"
_CTR = "likes / nullif(views, 0) AS ctr"
_IN_WEEK = "time::DATE BETWEEN DATE '2023-03-02' AND DATE '2023-03-08'"
_IN_AA_WEEK = "time::DATE BETWEEN DATE '2023-02-23' AND DATE '2023-03-01'"
_PAIR = "control_group, treatment_group"

_PAIR_ARMS = """(
    VALUES (0, 3, 'control', 0), (0, 3, 'treatment', 3),
           (1, 2, 'control', 1), (1, 2, 'treatment', 2)
) pair_arms(control_group, treatment_group, arm, exp_group)"""

_EXPERIMENT_ARMS = """(
    SELECT *, 'control' AS arm, control_group AS exp_group FROM experiments
    UNION ALL
    SELECT *, 'treatment', treatment_group FROM experiments
)"""


def _units(condition: str, extra_keys: str = "") -> str:
    return f"""(
    SELECT *, {_CTR} FROM (
        SELECT {extra_keys} exp_group, user_id, {_COUNTS}
        FROM feed_actions WHERE {condition} GROUP BY ALL
    ))"""


def _tail_integral_sql(start: str, log_density: str) -> str:
    """Build SQL for the tail area beyond ``start`` (trapezoid rule with x = start + exp(u))."""
    integrand = log_density.format(x=f"({start} + exp(step / 16))")
    return f"list_sum([exp(step / 16 + {integrand}) FOR step IN range(-640, 640)]) / 16"


def normal_p_value_sql(z: str) -> str:
    return (
        f"if({z} <= 0, 1, sqrt(2 / pi()) * {_tail_integral_sql(z, '-pow({x}, 2) / 2')})"
    )


_WELCH = """
    var_control / n_control + var_treatment / n_treatment AS squared_error,
    pow(squared_error, 2) / (pow(var_control / n_control, 2) / (n_control - 1)
                             + pow(var_treatment / n_treatment, 2) / (n_treatment - 1))
        AS freedom"""

_STUDENT = """
    n_control + n_treatment - 2 AS freedom,
    ((n_control - 1) * var_control + (n_treatment - 1) * var_treatment) / freedom
        * (1 / n_control + 1 / n_treatment) AS squared_error"""


def _t_test_sql(relation: str, value: str, by: str, formulas: str = _WELCH) -> str:
    moments = ", ".join(
        f"{function}({distinct} {value}) FILTER (arm = '{arm}') AS {name}_{arm}"
        for arm in ("control", "treatment")
        for name, function, distinct in (
            ("n", "count", ""),
            ("mean", "avg", ""),
            ("var", "var_samp", ""),
            ("kinds", "count", "DISTINCT"),
        )
    )
    return f"""(
    SELECT *, 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
              * {_tail_integral_sql("abs(t_stat)", "-(df + 1) / 2 * ln(1 + pow({x}, 2) / df)")} AS p_value
    FROM (
        SELECT *, {formulas},
               least(n_control, n_treatment) > 1 AND kinds_control + kinds_treatment > 2 AS defined,
               if(defined, (mean_control - mean_treatment) / sqrt(squared_error), NULL) AS t_stat,
               if(defined, freedom::DOUBLE, NULL) AS df
        FROM (SELECT {by}, {moments} FROM {relation} GROUP BY ALL)
    ))"""


EXPERIMENT_USER_CTR = f"""
SELECT experiment_id, arm, user_id, exp_group, {_COUNTS}, {_CTR}
FROM feed_actions JOIN {_EXPERIMENT_ARMS} USING (exp_group)
WHERE time::DATE BETWEEN start_date AND end_date GROUP BY 1, 2, 3, 4
"""

_ALL_UNITS = (
    f"(FROM experiments LEFT JOIN ({EXPERIMENT_USER_CTR}) USING (experiment_id))"
)

EXPERIMENT_ARM_SUMMARY = f"""
SELECT experiment_id, arm, count(user_id) AS num_users, count(ctr) AS users_with_views,
       coalesce(sum(u.likes), 0)::BIGINT AS likes, coalesce(sum(u.views), 0)::BIGINT AS views,
       avg(ctr) AS mean_ctr, sum(u.likes) / nullif(sum(u.views), 0) AS pooled_ctr
FROM {_EXPERIMENT_ARMS} LEFT JOIN ({EXPERIMENT_USER_CTR}) u USING (experiment_id, arm)
GROUP BY 1, 2
"""

ARM_BALANCE_CHECK = f"""
SELECT *, {normal_p_value_sql("sqrt(chi2)")} AS p_value, p_value > 0.05 AS is_balanced FROM (
    SELECT experiment_id, count(*) FILTER (arm = 'control') AS control_users,
           count(*) FILTER (arm = 'treatment') AS treatment_users,
           count(user_id) - count(DISTINCT user_id) AS users_in_both,
           pow(control_users - treatment_users, 2) / nullif(count(user_id), 0) AS chi2
    FROM {_ALL_UNITS} GROUP BY 1
)
"""

EXPERIMENT_CTR_TESTS = f"""
SELECT experiment_id, n_control, n_treatment, mean_control, mean_treatment, t_stat, p_value
FROM {_t_test_sql(_ALL_UNITS, "ctr", "experiment_id")}
"""

EXPERIMENT_RANK_TESTS = f"""
WITH ranked AS (
    SELECT *, count(value) OVER (PARTITION BY experiment_id, metric, value) AS ties,
           rank() OVER (PARTITION BY experiment_id, metric ORDER BY value NULLS LAST) AS first_rank
    FROM {_ALL_UNITS} UNPIVOT INCLUDE NULLS (value FOR metric IN (likes, views, ctr))
), statistics AS (
    SELECT experiment_id, metric, count(value) FILTER (arm = 'control') AS n1,
           count(value) FILTER (arm = 'treatment') AS n2, nullif(n1 * n2, 0) AS pairs,
           sum(first_rank + (ties - 1) / 2) FILTER (arm = 'control' AND ties > 0)
               - n1 * (n1 + 1) / 2 + 0 * pairs AS u_stat,
           sum(ties * ties - 1) FILTER (ties > 0) / ((n1 + n2) * (n1 + n2 - 1)) AS tied,
           CASE WHEN min(value) < max(value)
                THEN (abs(u_stat - pairs / 2) - 0.5) / sqrt(pairs / 12 * (n1 + n2 + 1 - tied))
           END AS z
    FROM ranked GROUP BY 1, 2
)
SELECT experiment_id, metric, n1 AS n_control, n2 AS n_treatment, u_stat, z,
       {normal_p_value_sql("z")} AS p_value
FROM statistics
"""

EXPERIMENT_SCORECARD = f"""
WITH outcomes AS (
    SELECT experiment_id, arm, likes, views, ctr,
           (SELECT count(receiver_id) FROM message_actions m
            WHERE m.user_id = u.user_id AND time::DATE BETWEEN start_date AND end_date) AS messages,
           (SELECT sign(count(*)) FROM feed_actions f
            WHERE f.user_id = u.user_id AND time::DATE - end_date BETWEEN 1 AND 7) AS returned
    FROM experiments JOIN ({EXPERIMENT_USER_CTR}) u USING (experiment_id)
), observations AS (
    FROM (FROM experiments LEFT JOIN outcomes USING (experiment_id))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (likes, views, ctr, messages, returned))
)
SELECT experiment_id, metric, n_control, n_treatment, mean_control, mean_treatment, t_stat, p_value
FROM {_t_test_sql("observations", "value", "experiment_id, metric")}
"""

SMOOTHED_USER_CTR = f"""
SELECT exp_group, user_id, likes, views,
       sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS arm_ctr,
       (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr
FROM {_units(_IN_WEEK)} WHERE exp_group IN (1, 2) WINDOW arm AS (PARTITION BY exp_group)
"""


def _linearized_likes_sql(relation: str, by: str) -> str:
    arm_stats = ", ".join(
        f"""sum(likes) FILTER (arm = '{arm}') OVER test
            / nullif(sum(views) FILTER (arm = '{arm}') OVER test, 0) AS {arm}_ctr,
            count(user_id) FILTER (arm = '{arm}') OVER test AS units_{arm}"""
        for arm in ("control", "treatment")
    )
    return f"""(
    SELECT *, {arm_stats}, likes - control_ctr * views AS linearized_likes
    FROM {relation} WINDOW test AS (PARTITION BY {by}))"""


_PER_ARM = "units_control, units_treatment, control_ctr, treatment_ctr"
_SIZES = "units_control AS n_control, units_treatment AS n_treatment"
_LINEARIZED = _linearized_likes_sql(
    f"{_PAIR_ARMS} LEFT JOIN {_units(_IN_WEEK)} USING (exp_group)", _PAIR
)

LINEARIZED_USER_LIKES = f"""
SELECT exp_group, user_id, control_group, likes, views, control_ctr, linearized_likes
FROM {_LINEARIZED} WHERE user_id IS NOT NULL
"""

LINEARIZED_LIKES_ANALYSIS = f"""
SELECT {_PAIR}, {_SIZES}, control_ctr, l.t_stat AS linearized_t,
       l.p_value AS linearized_p, c.t_stat AS ctr_t, c.p_value AS ctr_p,
       if(l.p_value + c.p_value = 0, abs(l.t_stat) > abs(c.t_stat), l.p_value < c.p_value)
           AS more_sensitive
FROM {_t_test_sql(_LINEARIZED, "linearized_likes", f"{_PAIR}, {_PER_ARM}")} l
JOIN {_t_test_sql(_LINEARIZED, "ctr", _PAIR, _STUDENT)} c USING ({_PAIR})
"""

EXPERIMENT_CUMULATIVE_TEST = f"""
WITH days AS (
    SELECT *, DATE '2023-03-02' + unnest(range(7))::INT AS through_date FROM {_PAIR_ARMS}
), so_far AS (
    SELECT {_PAIR}, arm, through_date, user_id, {_COUNTS}
    FROM days JOIN feed_actions USING (exp_group)
    WHERE time::DATE BETWEEN DATE '2023-03-02' AND through_date GROUP BY ALL
    UNION ALL BY NAME
    SELECT {_PAIR}, through_date FROM days
), units AS {_linearized_likes_sql("so_far", f"{_PAIR}, through_date")}
SELECT {_PAIR}, through_date, {_SIZES}, control_ctr, treatment_ctr, t_stat, p_value
FROM {_t_test_sql("units", "linearized_likes", f"{_PAIR}, through_date, {_PER_ARM}")}
"""

EXPERIMENT_BEFORE_AFTER = f"""
WITH changes AS (
    SELECT exp_group, later.ctr - earlier.ctr AS change
    FROM {_units(_IN_AA_WEEK)} earlier JOIN {_units(_IN_WEEK)} later USING (exp_group, user_id)
)
SELECT {_PAIR}, n_control, n_treatment, mean_control AS change_control,
       mean_treatment AS change_treatment, t_stat, p_value
FROM {_t_test_sql(f"{_PAIR_ARMS} LEFT JOIN changes USING (exp_group)", "change", _PAIR)}
"""

_SEGMENT_UNITS = " UNION ALL ".join(
    _units(_IN_WEEK, f"'{name}' AS dimension, {name}::VARCHAR AS dimension_value,")
    for name in ("os", "source", "gender", "country")
)

SEGMENT_WELCH_TESTS = f"""
WITH units AS (FROM ({_SEGMENT_UNITS}) JOIN {_PAIR_ARMS} USING (exp_group) WHERE views > 0)
SELECT {_PAIR}, dimension, dimension_value, n_control, n_treatment, mean_control, mean_treatment,
       t_stat, df, p_value
FROM {_t_test_sql("units", "ctr", f"{_PAIR}, dimension, dimension_value")}
"""

WEEKLY_ARM_PAIR_TESTS = f"""
WITH units AS (
    FROM {_units("exp_group IS NOT NULL", "date_trunc('week', time::DATE)::DATE AS week_start,")}
    WHERE views > 0
), arms AS (SELECT DISTINCT week_start, exp_group AS other FROM units),
paired AS (
    SELECT week_start, least(exp_group, other) AS group_a, greatest(exp_group, other) AS group_b,
           if(exp_group < other, 'control', 'treatment') AS arm, ctr
    FROM units JOIN arms USING (week_start) WHERE exp_group <> other
)
SELECT week_start, group_a, group_b, n_control AS n_a, n_treatment AS n_b, t_stat, p_value,
       p_value <= 0.05 AS rejected
FROM {_t_test_sql("paired", "ctr", "week_start, group_a, group_b", _STUDENT)}
"""

USER_CTR_QUANTILES = f"""
SELECT date, exp_group, num_users, ctrs[1 + num_users // 4] AS q25, ctrs[1 + num_users // 2] AS q50,
       ctrs[1 + num_users * 3 // 4] AS q75, ctrs[1 + num_users * 9 // 10] AS q90
FROM (
    SELECT date, exp_group, count(*) AS num_users, list(ctr ORDER BY ctr) AS ctrs
    FROM {_units("true", "time::DATE AS date,")} WHERE views > 0 GROUP BY ALL
)
"""

USER_CTR_HISTOGRAM = f"""
WITH units AS (
    SELECT exp_group, ctr, min(ctr) OVER () AS lo, max(ctr) OVER () - lo AS span,
           count(*) OVER () AS n,
           quantile_cont(ctr, 0.75) OVER () - quantile_cont(ctr, 0.25) OVER () AS iqr,
           if(span = 0, 1, ceil(greatest(log2(n) + 1, span * pow(n, 1 / 3) / nullif(2 * iqr, 0))))
               ::INT AS k
    FROM {_units(_IN_WEEK)} WHERE exp_group IN (1, 2) AND views > 0
)
SELECT exp_group, bin, lo + span * bin / k AS bin_low, lo + span * (bin + 1) / k AS bin_high,
       count(*) FILTER (span = 0 OR bin = least(floor((ctr - lo) / span * k), k - 1)) AS num_users
FROM (SELECT *, unnest(range(k))::INT AS bin FROM units) GROUP BY ALL
"""

USER_CTR_DENSITY = f"""
WITH units AS (FROM {_units(_IN_WEEK)} WHERE views > 0),
grid AS (
    SELECT exp_group, point, lo + (hi - lo) * point / 199 AS x, bandwidth FROM (
        SELECT exp_group, min(ctr) AS lo, max(ctr) AS hi, unnest(range(200))::INT AS point,
               stddev_samp(ctr) * pow(count(*), -0.2) AS bandwidth
        FROM units GROUP BY exp_group HAVING lo < hi
    )
)
SELECT exp_group, point, x, bandwidth,
       avg(exp(-pow((x - ctr) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN units USING (exp_group) GROUP BY ALL
"""


def _observed_units_sql(date_range: str) -> str:
    return f"""(
    SELECT experiment_id, arm, user_id, {_COUNTS}, {_CTR}
    FROM feed_actions JOIN {_EXPERIMENT_ARMS} USING (exp_group)
    WHERE time::DATE < DATE '2023-04-10' AND time::DATE BETWEEN {date_range} GROUP BY 1, 2, 3)"""


EXPERIMENT_ROLLOUT_DECISION = f"""
WITH during AS {_linearized_likes_sql(_observed_units_sql("start_date AND end_date"), "experiment_id")},
effect AS {_t_test_sql("during", "linearized_likes", "experiment_id, control_ctr, treatment_ctr")},
split AS {_t_test_sql(_observed_units_sql("start_date - 7 AND start_date - 1"), "ctr", "experiment_id")}
SELECT experiment_id, control_ctr, treatment_ctr, split.p_value AS split_p,
       if(treatment_ctr IS NULL, NULL, effect.p_value) AS effect_p,
       CASE WHEN end_date >= DATE '2023-04-10' THEN 'unfinished'
            WHEN split_p IS NULL OR effect_p IS NULL THEN 'no_data'
            WHEN split_p <= 0.05 THEN 'arms_differed'
            WHEN effect_p > 0.05 THEN 'inconclusive'
            WHEN treatment_ctr > control_ctr THEN 'roll_out'
            ELSE 'keep_control' END AS decision
FROM experiments LEFT JOIN split USING (experiment_id) LEFT JOIN effect USING (experiment_id)
"""

_ADJUSTED_UNITS = f"""(
    WITH units AS (
        SELECT experiment_id, arm, u.likes, u.views,
               count(*) FILTER (action = 'like') AS old_likes,
               count(*) FILTER (action = 'view') AS old_views
        FROM {_ALL_UNITS} u LEFT JOIN feed_actions f
          ON f.user_id = u.user_id AND start_date - time::DATE BETWEEN 1 AND 7
        GROUP BY experiment_id, arm, u.user_id, u.likes, u.views
    ), parts AS (
        SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS r,
               (likes - r * views) / avg(views) OVER own AS e,
               old_likes * sum(old_views) OVER test - old_views * sum(old_likes) OVER test AS gap,
               coalesce(gap / nullif(sum(old_views) OVER test, 0), old_likes) AS x
        FROM units
        WINDOW own AS (PARTITION BY experiment_id, arm), test AS (PARTITION BY experiment_id)
    )
    SELECT *, if(count(DISTINCT x) OVER test > 1, regr_slope(e, x) OVER test, 0) AS theta,
           r + e - theta * x AS value
    FROM parts WINDOW test AS (PARTITION BY experiment_id)
)"""

EXPERIMENT_CUPED_TEST = f"""
SELECT experiment_id, arms.n_control, arms.n_treatment,
       if(is_testable, theta, NULL) AS theta,
       if(is_testable, mean_control - mean_treatment, NULL) AS difference,
       if(is_testable, sqrt(squared_error), NULL) AS std_error,
       if(is_testable, sqrt(raw_variance), NULL) AS raw_std_error,
       if(squared_error > 1e-24, p_value, NULL) AS p_value
FROM (
    SELECT experiment_id, any_value(theta) AS theta,
           count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'treatment') AS n_treatment,
           var_samp(e) FILTER (arm = 'control') / n_control
               + var_samp(e) FILTER (arm = 'treatment') / n_treatment AS raw_variance,
           raw_variance IS NOT NULL AS is_testable
    FROM {_ADJUSTED_UNITS} GROUP BY experiment_id
) arms JOIN {_t_test_sql(_ADJUSTED_UNITS, "value", "experiment_id")} USING (experiment_id)
"""

EXPERIMENT_SEQUENTIAL_TEST = f"""
WITH seen AS (
    SELECT experiment_id, arm, user_id, action, time::DATE AS date
    FROM feed_actions JOIN {_EXPERIMENT_ARMS} USING (exp_group)
    WHERE date BETWEEN start_date AND end_date
), units AS (
    SELECT experiment_id, look_date, arm, user_id, {_COUNTS}, {_CTR}
    FROM seen
    JOIN (SELECT DISTINCT experiment_id, date AS look_date FROM seen) USING (experiment_id)
    WHERE date <= look_date GROUP BY 1, 2, 3, 4
), looks AS (
    SELECT *, if(defined, squared_error, NULL) AS v
    FROM {_t_test_sql("units", "ctr", "experiment_id, look_date")}
)
SELECT *, least(1, min(exp(-log_ratio)) OVER (PARTITION BY experiment_id ORDER BY look_date))
              AS p_value,
       p_value <= 0.05 AS can_stop
FROM (
    SELECT experiment_id, look_date, n_control, n_treatment,
           mean_control - mean_treatment AS difference,
           ln(v / (v + 9e-4)) / 2 + pow(difference, 2) * 9e-4 / (2 * v * (v + 9e-4)) AS log_ratio
    FROM looks
)
"""

EXPERIMENT_EARLY_REVIEW = f"""
SELECT experiment_id, 1 - pow(std_error / nullif(raw_std_error, 0), 2) AS variance_removed,
       stop_date, (last_look - stop_date)::INT AS days_saved
FROM ({EXPERIMENT_CUPED_TEST}) LEFT JOIN (
    SELECT experiment_id, min(look_date) FILTER (can_stop) AS stop_date, max(look_date) AS last_look
    FROM ({EXPERIMENT_SEQUENTIAL_TEST}) GROUP BY experiment_id
) USING (experiment_id)
"""
