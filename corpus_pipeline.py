"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the previous stage's full output. The first four preserve the input columns; the
last adds each sample's position in the mix. No stage truncates long texts, and empty input gives
empty output. Extra columns pass through, unless the last stage adds a column with the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm.common.frames import read_corpus_table
from metricmill.llm.decontamination import drop_contaminated
from metricmill.llm.jaccard.join import drop_near_duplicates
from metricmill.llm.mixing import temperature_mix
from metricmill.llm.quality.rules import drop_low_quality
from metricmill.llm.substrings.dedup import drop_repeated_passages
from metricmill.storage.workspace import new_scratch_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short, and there is no maximum length. Duplicate rows get the
    same result, and a text exactly at a threshold is kept. All other columns pass through.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at a word 5-gram Jaccard threshold of 0.8, keeping each cluster's smallest id.

    One copy of a duplicate row is kept; id ties are broken by text hash. Texts without words are
    never clustered and are all kept. Long texts are not truncated. All other columns pass through.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those that had none, including nulls, are kept
    unchanged. Rows with the same id and text get the same result; other id ties are broken by text
    hash. Long texts are not truncated. All other columns pass through.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the ``benchmark`` table.

    Texts without words are kept, and an empty benchmark drops nothing. A text at exactly 5% is
    dropped along with its duplicates. Long texts are not truncated. All other columns pass through.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling to the input's word count; one row per sample.

    Texts without words are never sampled, and long texts are not truncated. Null is its own source.
    Rows with the same id and text may swap positions. Added columns overwrite same-named ones.
    """
    return temperature_mix(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input gives an empty mix.

    Each stage is checkpointed as Parquet in the shared scratch directory, so losing an executor
    never recomputes an earlier stage. Columns that a stage does not use pass through.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
