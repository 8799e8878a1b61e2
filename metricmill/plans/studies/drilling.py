"""Rank oil regions for drilling by predicted reserves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import all_finite, finite, total
from metricmill.operators.joins import Lookup
from metricmill.operators.ranking import with_row_number, top_k
from metricmill.operators.regression import fitted_value, fit_least_squares
from metricmill.operators.reshape import union_by_name
from metricmill.storage.tables import publish
from metricmill.storage.workspace import materialize

MEASUREMENTS = ("porosity", "thickness", "pressure")
MIN_DRILLED_SITES = 5
NUM_WELLS = 50


def rank_regions(
    sites: DataFrame, output_dir: str, num_wells: int = NUM_WELLS
) -> DataFrame:
    """Rank regions by the predicted reserves of their top ``num_wells`` undrilled sites.

    Fits one linear model per region on its drilled sites. Regions with too few drilled sites or no
    unique fit rank last. The selected sites and their predictions are written to ``output_dir``.
    """
    region_keys = ["oil_region"]
    valid_sites = sites.filter(all_finite(MEASUREMENTS)).withColumn(
        "reserves", finite("reserves")
    )
    models = fit_least_squares(valid_sites, region_keys, "reserves", MEASUREMENTS)
    model_lookup = Lookup(
        models.filter(F.col("num_rows") >= MIN_DRILLED_SITES), region_keys
    )
    predictions = model_lookup.attach_to(valid_sites, "left").select(
        *region_keys,
        "site_id",
        "reserves",
        fitted_value(MEASUREMENTS).alias("predicted_reserves"),
    )
    candidates = predictions.filter(
        "reserves IS NULL AND predicted_reserves IS NOT NULL"
    )
    order_by = [F.desc("predicted_reserves"), "site_id"]
    top_sites = materialize(
        top_k(candidates.drop("reserves"), region_keys, order_by, num_wells)
    )
    publish(output_dir, f"best{num_wells}", {"chosen_sites": top_sites})

    rmse = F.sqrt(F.avg((F.col("predicted_reserves") - F.col("reserves")) ** 2))
    region_stats = (
        union_by_name(
            predictions,
            top_sites.selectExpr(*region_keys, "predicted_reserves AS chosen_reserves"),
        )
        .groupBy(region_keys)
        .agg(
            F.count("reserves").alias("drilled"),
            (F.count("site_id") - F.count("reserves")).alias("candidates"),
            rmse.alias("rmse"),
            F.when(rmse.isNotNull(), total("chosen_reserves")).alias("best_total"),
        )
    )
    ranked = with_row_number(
        region_stats, [], [F.desc_nulls_last("best_total"), *region_keys]
    )
    return ranked.withColumn("place", F.col("place").cast("int"))
