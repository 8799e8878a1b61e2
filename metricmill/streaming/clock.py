"""State eviction based on ingestion time rather than event time.

With a watermark on ``time``, one device with a fast clock could advance it and make all other rows
late. Instead, ``loaded_at`` drives the watermark, and each state entry has its own deadline.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.times import DAY
from metricmill.storage import files

# The watermark starts at 1970 and drops rows that expire by then, so shift times 2,000 years ahead.
EXPIRY_OFFSET_SECONDS = 730_485 * DAY


def with_expiry(events: DataFrame, deadline: Column) -> DataFrame:
    """Add an ``expires`` column that streaming aggregations can group by to enable state eviction.

    A group is evicted once a row has been loaded at or after its ``deadline``, which must be a
    whole second. Rows that arrive for the group after eviction are dropped.
    """

    def add_expiry_offset(timestamp: Column) -> Column:
        return F.timestamp_seconds(F.unix_seconds(timestamp) + EXPIRY_OFFSET_SECONDS)

    watermarked_df = events.withColumn("_clock", add_expiry_offset(F.col("loaded_at")))
    watermarked_df = watermarked_df.withWatermark("_clock", "0 seconds")
    # Spark applies the watermark to whichever column carries this metadata, as window columns do.
    metadata = watermarked_df.schema["_clock"].metadata
    return watermarked_df.select(
        *events.columns, add_expiry_offset(deadline).alias("expires", metadata=metadata)
    )


def read_eviction_watermark(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> int:
    """Return the latest deadline, in epoch seconds, whose groups are evicted by the end of a batch.

    Spark records a batch's watermark in its offset log before running it, and reuses it on a retry.
    """
    _version, metadata, *_ = files.read_lines(
        spark, f"{checkpoint_dir}/offsets/{batch_id}"
    )
    return json.loads(metadata)["batchWatermarkMs"] // 1000 - EXPIRY_OFFSET_SECONDS
