"""Genre preferences and listening habits by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.text import clean_label
from metricmill.functions.times import HOUR, slot_number, utc_date
from metricmill.operators.ranking import top_k
from metricmill.storage.workspace import materialize

# Labels for the six-hour buckets of a UTC day.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def clean_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, normalize genres and drop rows with a missing city or genre."""
    deduplicated = plays.filter("city IS NOT NULL").distinct()
    return deduplicated.withColumn("genre", clean_label("genre")).filter(
        "genre IS NOT NULL"
    )


def get_top_genres(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's most played genres, with their share of city and overall plays."""
    counts = materialize(
        clean_plays(plays)
        .groupBy("city", "genre")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("listener_id").alias("listeners"),
        )
    )
    city_totals, genre_totals = (
        counts.groupBy(key).agg(F.sum("plays").alias(f"{key}_plays"))
        for key in ("city", "genre")
    )
    return (
        top_k(counts, ["city"], [F.desc("plays"), "genre"], top_n)
        .join(city_totals, "city")
        .join(genre_totals, "genre")
        .select(
            "city",
            "place",
            "genre",
            "plays",
            "listeners",
            (F.col("plays") / F.col("city_plays")).alias("city_share"),
            (F.col("genre_plays") / counts.agg(F.sum("plays")).scalar()).alias(
                "overall_share"
            ),
        )
    )


def summarize_weekly_listening(plays: DataFrame) -> DataFrame:
    """Return the play count and top genre per city, weekday (1 is Monday) and day part."""
    day_part = F.lit(list(DAY_PARTS))[
        F.pmod(slot_number("played_at", 6 * HOUR), 4).cast("int")
    ]
    time_cols = {
        "day_of_week": F.weekday(utc_date("played_at")) + 1,
        "day_part": day_part,
    }
    genre_counts = (
        clean_plays(plays)
        .withColumns(time_cols)
        .groupBy("city", *time_cols, "genre")
        .count()
    )
    return genre_counts.groupBy("city", *time_cols).agg(
        F.sum("count").alias("plays"),
        F.min(F.struct(-F.col("count"), "genre"))["genre"].alias("top_genre"),
        (F.max("count") / F.sum("count")).alias("top_genre_share"),
    )
