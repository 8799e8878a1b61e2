"""Naive reference implementations of the statistics, written directly from their definitions."""

import math
import struct
from collections import Counter

import numpy as np
import xxhash

from metricmill.periods import Period
from tests.compare import duckdb_rows


def units(data_dir: str, period: Period, group: int) -> list[dict]:
    """Return per-user like and view counts for one experiment arm."""
    return duckdb_rows(
        f"""SELECT user_id, count(*) FILTER (action = 'like') AS likes,
                   count(*) FILTER (action = 'view') AS views
            FROM feed_actions
            WHERE exp_group = {group} AND time::DATE BETWEEN '{period.first}' AND '{period.last}'
            GROUP BY user_id""",
        data_dir,
    )


def ctrs(users: list[dict]) -> list[float]:
    return [user["likes"] / user["views"] for user in users if user["views"]]


def pooled_ctr(users: list[dict]) -> float | None:
    views = sum(user["views"] for user in users)
    return sum(user["likes"] for user in users) / views if views else None


def bucket_of(user_id: int, buckets: int = 50) -> int:
    return xxhash.xxh64(struct.pack("<q", user_id)).intdigest() % buckets


def t_p_value(t: float, df: float) -> float:
    """Return the two-sided p-value by integrating Student's t density with x = sqrt(df) tan(a)."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(df)), math.pi / 2, 400_001)
    scale = (
        2
        * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
        / math.sqrt(math.pi)
    )
    return scale * np.trapezoid(np.cos(angles) ** (df - 1), angles)


def welch(a: list[float], b: list[float]) -> tuple[float, float]:
    """Return Welch's t statistic and its p-value."""
    mean_var_a, mean_var_b = (np.var(sample, ddof=1) / len(sample) for sample in (a, b))
    t = (np.mean(a) - np.mean(b)) / math.sqrt(mean_var_a + mean_var_b)
    df = (mean_var_a + mean_var_b) ** 2 / (
        mean_var_a**2 / (len(a) - 1) + mean_var_b**2 / (len(b) - 1)
    )
    return t, t_p_value(t, df)


def mann_whitney(a: list[float], b: list[float]) -> tuple[float, float]:
    """Return the Mann-Whitney U statistic, computed by pairwise comparison, and its p-value."""
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    n, num_pairs = len(a) + len(b), len(a) * len(b)
    tie_term = sum(k**3 - k for k in Counter([*a, *b]).values())
    z = (abs(u - num_pairs / 2) - 0.5) / math.sqrt(
        num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def roc_auc(rows: list[dict], label: str = "label") -> float:
    positives, negatives = (
        [row["score"] for row in rows if row[label] == value] for value in (1, 0)
    )
    return mann_whitney(positives, negatives)[0] / (len(positives) * len(negatives))
