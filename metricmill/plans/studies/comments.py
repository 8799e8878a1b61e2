"""TF-IDF term weights for shop comments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.text import words
from metricmill.operators.joins import Lookup
from metricmill.settings import get_max_parallelism
from metricmill.storage.workspace import materialize

# Sentinel added to every document, so its frequency is the corpus size. Real terms are never empty.
_ALL_DOCUMENTS_TERM = ""


def inverse_document_frequency(num_documents: Column) -> Column:
    """Return the smoothed IDF from the ``df`` (document frequency) column and the corpus size."""
    return F.log((1 + num_documents) / (1 + F.col("df"))) + 1


def compute_tfidf(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute ``tf``, ``df`` and the L2-normalized TF-IDF ``weight`` per document and ``term``.

    Uses smoothed IDF: ``ln((1 + N) / (1 + df)) + 1``. The text is read and tokenized once, then
    repartitioned by document so term counts and normalization need no further shuffle.
    """
    tokenized = materialize(documents.select(id_col, words(text_col).alias("terms")))
    distinct_terms = F.array_append(F.array_distinct("terms"), _ALL_DOCUMENTS_TERM)
    doc_terms = tokenized.select(F.explode(distinct_terms).alias("term"))
    doc_frequencies = Lookup(
        doc_terms.groupBy("term").agg(F.count("*").alias("df")), ["term"]
    )
    num_documents = doc_frequencies.table.agg(F.max("df")).scalar()
    term_counts = (
        tokenized.repartition(get_max_parallelism(documents.sparkSession), id_col)
        .select(id_col, F.explode("terms").alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count("*").alias("tf"))
    )
    raw_weight = F.col("tf") * inverse_document_frequency(num_documents)
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(id_col)))
    weighted = doc_frequencies.attach_to(term_counts).withColumn("weight", raw_weight)
    return weighted.withColumn("weight", F.col("weight") / l2_norm)
