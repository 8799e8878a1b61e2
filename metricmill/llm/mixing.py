"""Temperature-based source mixing that samples shuffled blocks up to per-source token budgets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.numeric import sum_aggregates
from metricmill.llm.common.batches import map_texts
from metricmill.llm.common.frames import unpack_rows
from metricmill.llm.common.words import TokenizedTexts, encode_utf8
from metricmill.operators.joins import Lookup
from metricmill.operators.ranking import with_running_totals
from metricmill.storage.workspace import materialize

EXPONENT_PRECISION = 1e-12
BLOCK_KEY = ["source_key", "block"]


@dataclass(frozen=True)
class MixTarget:
    """Configuration for a source mix.

    ``entropy`` is the minimum entropy of the weights, normalized by that of uniform weights; 1
    requests the most uniform mix that ``max_epochs`` allows. ``max_epochs`` limits the number of
    passes over any source and takes precedence over ``entropy``. ``budget`` is the number of tokens
    to sample and defaults to the corpus size. Sources are shuffled in blocks of approximately
    ``block_tokens`` tokens.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 15
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError(
                f"the entropy is a share between 0 and 1, unlike {self.entropy}"
            )


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Choose the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    Return the largest exponent up to 1 that meets the entropy target, unless the epoch limit requires
    a larger one. Entropy and repetition both decrease as the exponent grows, so both bounds are found
    by bisection.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        scaled = (sizes / sizes.max()) ** exponent
        return scaled / (scaled @ counts)

    def below_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(weights * np.log(weights)) @ counts
            < target.entropy * np.log(counts.sum()) - 1e-12
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= target.max_epochs * (1 + 1e-12)

    if not within_epoch_limit(1.0):
        raise ValueError(
            f"{budget} tokens are more than {target.max_epochs} times the corpus"
        )
    return max(
        _find_min_exponent(below_entropy_target), _find_min_exponent(within_epoch_limit)
    )


def source_budgets(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``source_budget`` columns based on ``source_tokens``.

    Only distinct source sizes are collected; a corpus of ``n`` tokens has fewer than ``sqrt(2 n)``.
    """
    size_counts = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy() for column in size_counts.columns)
    budget = int(sizes @ counts) if target.budget is None else target.budget
    exponent = choose_exponent(sizes, counts, budget, target) if len(sizes) else 1.0
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(float(sizes**exponent @ counts))
    )
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "source_budget": F.round(weight * budget).cast("long"),
        }
    )


def temperature_mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Sample documents to fill the token budget of each ``source``, returning one row per sample.

    Each source's documents are hashed into blocks. Every ``epoch`` reads all blocks in a new order,
    and the last epoch stops within half a document of the budget. The output adds ``n_tokens``,
    ``epoch``, ``block``, ``token_offset`` within the source's stream, ``mix_position``, and the
    source's ``weight``, ``source_budget`` and ``exponent``. When sorted by ``mix_position``, which
    ranges from 0 to 1, every contiguous range of the mix follows the target weights.

    ``token_count`` gives each row's token count and defaults to the word count of ``text``. Rows
    without tokens are never sampled. Null sources form their own group, and duplicate rows are
    treated as separate documents. Sampling is deterministic for a given seed, except that rows with
    the same id and text tie and may swap order. Texts are never truncated, and empty input returns
    no rows. The ``carried`` columns (all by default) pass through a single shuffle; output columns
    replace any with the same name.
    """
    if token_count is None:
        token_count = map_texts(
            "text",
            lambda texts: pa.array(TokenizedTexts(encode_utf8(texts)).counts),
            "long",
        )
    docs_with_counts = docs.select(
        F.struct(*carried).alias("row"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.xxhash64(F.lit(target.seed), "doc_id", "text").alias("draw"),
        token_count.cast("long").alias("n_tokens"),
    ).filter("n_tokens > 0")
    doc_sizes = materialize(docs_with_counts.drop("row"))
    source_totals = doc_sizes.groupBy("source_key").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    sources = Lookup(source_budgets(materialize(source_totals), target), ["source_key"])

    def assign_blocks(df: DataFrame) -> DataFrame:
        n_blocks = F.ceil(F.col("source_tokens") / target.block_tokens)
        return sources.attach_to(df).withColumn("block", F.pmod("draw", n_blocks))

    n_tokens = F.col("n_tokens")
    midpoint = F.col("token_offset") + n_tokens / 2
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("draw", "n_tokens")
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    samples = (
        assign_blocks(docs_with_counts)
        .withColumn("offset_in_block", F.sum(n_tokens).over(block_window) - n_tokens)
        .join(
            _block_schedule(assign_blocks(doc_sizes), target.seed).hint("merge"),
            BLOCK_KEY,
        )
        .withColumn("token_offset", F.col("block_offset") + F.col("offset_in_block"))
        .withColumn("mix_position", F.try_divide(midpoint, "source_budget"))
        .filter("mix_position < 1")
    )
    added_cols = ("n_tokens", "epoch", "block", "token_offset", "mix_position")
    return unpack_rows(
        samples,
        {name: name for name in (*added_cols, "weight", "source_budget", "exponent")},
    )


def _block_schedule(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return the token offset of each (block, epoch) pair that starts within its source's budget."""
    blocks = doc_sizes.groupBy(*BLOCK_KEY, "source_tokens", "source_budget").agg(
        *sum_aggregates("n_tokens")
    )
    last_epoch = F.expr("(source_budget - 1) div source_tokens")
    block_epochs = materialize(
        blocks.filter("source_budget > 0").withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
        )
    )
    sort_keys = ["epoch", F.xxhash64(F.lit(seed), "epoch", *BLOCK_KEY), "block"]
    return (
        with_running_totals(block_epochs, ["source_key"], sort_keys, F.col("n_tokens"))
        .filter("total_before < source_budget")
        .select(*BLOCK_KEY, "epoch", F.col("total_before").alias("block_offset"))
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    while high - low > EXPONENT_PRECISION:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
