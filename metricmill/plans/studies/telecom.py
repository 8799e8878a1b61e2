"""Mobile subscriber billing and revenue by plan. All monetary amounts are integer cents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import row_sum, total
from metricmill.functions.times import utc_date
from metricmill.operators.joins import Lookup


class ServiceColumns(NamedTuple):
    """Column names for a service's usage, allowance, unit price and overage charge."""

    used: str
    included: str
    price: str
    charge: str


SERVICES = {
    "call": ServiceColumns("minutes", "included_minutes", "minute_price", "call_cents"),
    "sms": ServiceColumns("sms", "included_sms", "sms_price", "sms_cents"),
    "data": ServiceColumns("megabytes", "included_mb", "mb_price", "data_cents"),
}
USAGE_COLUMNS = tuple(service.used for service in SERVICES.values())
CHARGE_COLUMNS = tuple(service.charge for service in SERVICES.values())


def aggregate_monthly_usage(usage: DataFrame) -> DataFrame:
    """Deduplicate valid records and sum minutes, SMS and megabytes per subscriber and month."""
    month = F.trunc(utc_date("used_at"), "month").alias("month")
    aggregates = (
        total("quantity", F.col("kind") == kind).alias(service.used)
        for kind, service in SERVICES.items()
    )
    return (
        usage.filter(F.col("kind").isin(*SERVICES) & (F.col("quantity") >= 0))
        .select("record_id", "subscriber_id", month, "kind", "quantity")
        .distinct()
        .groupBy("subscriber_id", "month")
        .agg(*aggregates)
    )


def compute_monthly_bills(
    usage: DataFrame, subscribers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute one bill per subscriber and month with usage, excluding unknown plans.

    Usage above the monthly allowance is charged per unit. Unused allowance does not roll over.
    """
    subscriber_plans = subscribers.select("subscriber_id", "plan_id")
    monthly_usage = aggregate_monthly_usage(usage).join(
        subscriber_plans, "subscriber_id"
    )
    usage_with_rates = Lookup(plans.drop("plan_name"), ["plan_id"]).attach_to(
        monthly_usage
    )
    return (
        usage_with_rates.withColumns(
            {service.charge: _overage_charge(service) for service in SERVICES.values()}
        )
        .withColumn("overage_cents", row_sum(map(F.col, CHARGE_COLUMNS)))
        .selectExpr(
            "subscriber_id",
            "month",
            "plan_id",
            *USAGE_COLUMNS,
            "monthly_fee AS fee_cents",
            *CHARGE_COLUMNS,
            "overage_cents",
            "monthly_fee + overage_cents AS total_cents",
        )
    )


def compute_revenue_by_plan(bills: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute total, per-component and per-bill revenue by plan, including plans with no bills."""
    revenue = bills.groupBy("plan_id").agg(
        F.count_distinct("subscriber_id").alias("subscribers"),
        F.count("*").alias("bills"),
        *(
            total(name).alias(name)
            for name in ("fee_cents", *CHARGE_COLUMNS, "total_cents")
        ),
    )
    all_plans = plans.select("plan_id", "plan_name").join(revenue, "plan_id", "left")
    return all_plans.fillna(0).withColumn(
        "cents_per_bill", F.try_divide("total_cents", "bills")
    )


def _overage_charge(service: ServiceColumns) -> Column:
    overage = F.greatest(F.col(service.used) - F.col(service.included), F.lit(0))
    return overage * F.col(service.price)
