"""Exact, distributed top-k maximum inner product search.

Vectors are hash-partitioned by id into shards of bounded size, so identical vectors spread evenly,
and each shard is indexed by a ball tree. Queries are batched into blocks and searched in rounds,
starting with one shard and covering more each round. Matches are merged per block between rounds,
and each query's current kth score is passed on so that later shards can prune from the root.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.numeric import total
from metricmill.llm.common.arrays import find_runs
from metricmill.llm.common.batches import columns
from metricmill.llm.common.vectors import from_bytes, vectors_to_matrix, to_bytes
from metricmill.llm.search.ball_tree import LEAF_POINTS, NO_SCORE, BallTree, TopKMatches
from metricmill.operators.reshape import create_literal_df, union_by_name
from metricmill.storage.workspace import materialize

SCALE = 256

# Target shard size, in vectors times dimensions. Building a tree takes about 20 bytes per entry.
SHARD_ENTRIES = 1 << 24

BLOCK_QUERIES = 8192

# Each round multiplies the total number of shards searched per query by this factor.
WAVE_GROWTH = 16

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62

TREE_SCHEMA = "shard long, tree binary"
SETTINGS_SCHEMA = "shards long, scale double"
BLOCK_SCHEMA = "home long, block long, queries binary, leaders binary, kth binary"
MATCH_SCHEMA = "query_id long, rank int, vec_id long, score long"


@dataclass(frozen=True)
class VectorIndex:
    """One serialized ``tree`` per non-empty ``shard``, plus shard count and quantization scale."""

    trees: DataFrame
    shards: int
    scale: float

    def plus(self, other: Self) -> Self:
        """Merge two indexes, such as a corpus and an incremental load, without rebuilding trees."""
        if other.scale != self.scale:
            raise ValueError(
                f"scores at the scales {self.scale} and {other.scale} do not compare"
            )
        renumbered_df = other.trees.withColumn("shard", F.col("shard") + self.shards)
        return VectorIndex(
            union_by_name(self.trees, renumbered_df),
            self.shards + other.shards,
            self.scale,
        )

    def save(self, path: str) -> None:
        """Save to a new directory. Settings are written last, so a partial index cannot load."""
        # A tree is tens of megabytes, and by default Parquet buffers 100 rows before a size check.
        write_options = {
            f"parquet.page.size.row.check.{bound}": 1 for bound in ("min", "max")
        }
        self.trees.write.options(**write_options).parquet(f"{path}/trees")
        settings = [(self.shards, float(self.scale))]
        settings_df = create_literal_df(
            self.trees.sparkSession, settings, SETTINGS_SCHEMA
        )
        settings_df.write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save`` in this or any other session."""
        settings = spark.read.parquet(f"{path}/settings").first()
        return cls(spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees"), *settings)


def build_index(
    df: DataFrame,
    scale: float = SCALE,
    shard_entries: int = SHARD_ENTRIES,
    leaf_points: int = LEAF_POINTS,
) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id``, quantizing every entry x to ``floor(scale * x)``.

    Rows are skipped if the id or vector is null, an entry is null or non-finite, or the quantized
    norm reaches 2**31, where scores could overflow 64 bits. Vectors with fewer dimensions,
    including empty ones, are treated as zero-padded. Other columns are ignored.
    """
    n_entries = df.agg(total(F.array_size("embedding") + 1)).first()[0]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_entries / shard_entries), parallelism)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(_quantize_vectors(batches, scale), itemgetter(0)):
            _, ids, matrices = zip(*chunks)
            n_dims = max(matrix.shape[1] for matrix in matrices)
            points = np.vstack(
                [np.pad(m, ((0, 0), (0, n_dims - m.shape[1]))) for m in matrices]
            )
            tree = BallTree.build(np.concatenate(ids), points, leaf_points)
            yield pa.record_batch({"shard": [shard], "tree": [to_bytes(*tree)]})

    trees_df = _partition_by_shard(df, n_shards).mapInArrow(build_trees, TREE_SCHEMA)
    return VectorIndex(materialize(trees_df), n_shards, scale)


def top_inner_products(
    index: VectorIndex, queries_df: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are filtered and quantized as in ``build_index``. The score is the inner product of the
    quantized vectors, with ties broken by smaller id. If there are fewer than ``k`` candidates, all
    are returned, so an empty input on either side gives no rows. Duplicate rows count as separate
    queries or candidates, but ``skip_own_id`` excludes every candidate with the query's id.
    """
    if k < 1:
        raise ValueError(f"a search returns at least one match, not {k}")
    pack = partial(_pack_blocks, scale=index.scale, k=k)
    blocks_df = _partition_by_shard(queries_df, index.shards).mapInArrow(
        pack, BLOCK_SCHEMA
    )
    start_step = 0
    while start_step < index.shards:
        blocks_df = materialize(blocks_df)
        end_step = min(max(1, start_step * WAVE_GROWTH), index.shards)
        # Start each block at its own shard to spread even the first round across all shards.
        steps_df = blocks_df.withColumn(
            "step", F.explode(F.sequence(F.lit(start_step), F.lit(end_step - 1)))
        )
        shard = ((F.col("home") + F.col("step")) % index.shards).alias("shard")
        matches_df = _cogroup_streaming(
            index.trees,
            steps_df.select(shard, "home", "block", "queries", "kth"),
            ["shard"],
            partial(_search_shard, k=k, skip_own_id=skip_own_id),
            "home long, block long, matches binary",
            index.shards,
        )
        blocks_df = _cogroup_streaming(
            blocks_df,
            matches_df,
            ["home", "block"],
            _merge_block_matches,
            BLOCK_SCHEMA,
            index.shards,
        )
        start_step = end_step
    return blocks_df.mapInArrow(_unpack_blocks, MATCH_SCHEMA)


def _partition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    valid_df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    sharded_df = valid_df.withColumn("shard", F.pmod(F.xxhash64("vec_id"), n_shards))
    return sharded_df.repartition(n_shards, "shard").sortWithinPartitions("shard")


def _quantize_vectors(
    batches: Iterable[pa.RecordBatch], scale: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (shard, ids, quantized vectors) per same-shard run, in the smallest dtype that fits."""
    for batch in batches:
        shards, ids = columns(batch, "shard", "vec_id")
        for start, size in zip(*find_runs(shards)):
            row_idx, matrix = vectors_to_matrix(
                batch["embedding"][start : start + size]
            )
            with np.errstate(over="ignore"):
                points = np.floor(matrix * scale)
                in_range = np.vecdot(points, points) < MAX_SQUARED_NORM
            if in_range.any():
                dtype = np.min_scalar_type(
                    -1 - int(np.abs(points[in_range]).max(initial=0))
                )
                yield int(shards[start]), ids[start + row_idx[in_range]], points[
                    in_range
                ].astype(dtype)


def _cogroup_streaming(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    process_group: Callable[[dict, Iterator[dict]], Iterator[dict]],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Call ``process_group`` with each key's single left row and an iterator of its right rows.

    Right rows are streamed, so groups can be any size. Keys without a left row are skipped.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter(*keys)):
            if (left_row := next(group))["is_host"]:
                yield from (
                    pa.RecordBatch.from_pylist([row])
                    for row in process_group(left_row, group)
                )

    combined_df = union_by_name(
        left_df.withColumn("is_host", F.lit(True)), right_df
    ).repartition(n_partitions, *keys)
    return combined_df.sortWithinPartitions(*keys, F.desc("is_host")).mapInArrow(
        process_partition, schema
    )


def _block(home_shard: int, block_id: int, queries: bytes, top_k: TopKMatches) -> dict:
    search_state = {"leaders": to_bytes(*top_k), "kth": to_bytes(*top_k.last())}
    return {"home": home_shard, "block": block_id, "queries": queries} | search_state


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], scale: float, k: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (
            home_shard,
            ids[start : start + BLOCK_QUERIES],
            points[start : start + BLOCK_QUERIES],
        )
        for home_shard, ids, points in _quantize_vectors(batches, scale)
        for start in range(0, len(ids), BLOCK_QUERIES)
    )
    for block_id, (home_shard, ids, points) in enumerate(chunks):
        block = _block(
            home_shard, block_id, to_bytes(ids, points), TopKMatches.vacant(len(ids), k)
        )
        yield pa.RecordBatch.from_pylist([block])


def _search_shard(
    shard: dict, blocks: Iterator[dict], k: int, skip_own_id: bool
) -> Iterator[dict]:
    """Yield each block's matches in this shard that outrank its kth matches from earlier rounds."""
    tree = BallTree(*from_bytes(shard["tree"]))
    for block in blocks:
        (ids, points), kth = from_bytes(block["queries"]), TopKMatches(
            *from_bytes(block["kth"])
        )
        top_k = TopKMatches(*(np.repeat(column, k, axis=1) for column in kth))
        tree.search(points, ids if skip_own_id else None, top_k)
        is_new = kth.are_beaten(np.arange(len(ids))[:, None], *top_k)
        if is_new.any():
            matches = to_bytes(
                np.nonzero(is_new)[0], top_k.scores[is_new], top_k.ids[is_new]
            )
            yield {"home": block["home"], "block": block["block"], "matches": matches}


def _merge_block_matches(block: dict, findings: Iterator[dict]) -> Iterator[dict]:
    top_k = TopKMatches(*from_bytes(block["leaders"]))
    for shard_result in findings:
        top_k.admit(*from_bytes(shard_result["matches"]))
    yield _block(block["home"], block["block"], block["queries"], top_k)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        (query_ids, _), (scores, ids) = from_bytes(block["queries"]), from_bytes(
            block["leaders"]
        )
        query_idx, rank_idx = filled_slots = np.nonzero(scores != NO_SCORE)
        ranked = {
            "query_id": query_ids[query_idx],
            "rank": rank_idx.astype(np.int32) + 1,
        }
        yield pa.record_batch(
            ranked | {"vec_id": ids[filled_slots], "score": scores[filled_slots]}
        )
