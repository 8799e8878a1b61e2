"""Default dates and experiment arms for the predefined queries."""

from datetime import UTC, date, datetime

from metricmill.periods import Period

HISTORY_PERIOD = Period(date(2023, 1, 30), date(2023, 4, 10))
RUN_DATE = date(2023, 4, 10)
NOW = datetime(2023, 4, 10, 19, 20, tzinfo=UTC)
AUDIENCE_DROP_DATE = date(2023, 3, 21)
CHURN_MONDAY = date(2023, 3, 27)
FULL_WEEKS = Period(date(2023, 1, 30), date(2023, 4, 9))
SURVIVAL_CUTOFF = date(2023, 4, 3)
TRAINING_CUTOFF = date(2023, 3, 27)
BACKTEST_PERIOD = Period(date(2023, 3, 14), date(2023, 4, 10))

AA_WEEK = Period(date(2023, 2, 23), date(2023, 3, 1))
EXPERIMENT_WEEK = Period(date(2023, 3, 2), date(2023, 3, 8))

# Pairs of ``exp_group`` values, control first.
AA_PAIR = (2, 3)
AB_PAIR = (1, 2)
EXPERIMENT_PAIRS = ((0, 3), (1, 2))

SEED = 0
