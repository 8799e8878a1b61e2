"""Null-safe equi-joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.numeric import row_sum, total
from metricmill.settings import BROADCAST_BYTES, ROWS_PER_TASK
from metricmill.storage.workspace import materialize

# Broadcast hash table size per row and per field or array element, excluding string data.
ROW_BYTES = 32
FIELD_BYTES = 8


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Perform an inner or left equi-join, keeping one copy of each join key.

    If either side is known to have no null keys, disabling ``null_safe`` makes the join faster.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    conditions = [a.eqNullSafe(b) if null_safe else a == b for a, b in key_pairs]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class Lookup:
    """A lookup table of unknown size to be joined to large, skewed DataFrames.

    The table may hold scalars and numeric arrays. It is materialized and its size estimated once.
    A small table is broadcast to avoid a shuffle; a large one uses a salted join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self.keys = keys
        null_key_count = row_sum(F.count_if(F.isnull(key)) for key in keys)
        size_bytes, self.has_null_keys = self.table.agg(
            _estimate_size_in_bytes(table), null_key_count > 0
        ).first()
        self.is_small = size_bytes <= BROADCAST_BYTES.get(table.sparkSession)

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with an inner or left join."""
        if self.is_small:
            return join_on(
                df, F.broadcast(self.table), self.keys, how, self.has_null_keys
            )
        return salted_join(df, self.table, self.keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
    counted_in: str | None = None,
) -> DataFrame:
    """Join like ``join_on``, salting each hot key of ``df`` across as many tasks as it needs.

    Only the lookup rows for hot keys are replicated. The salt is a hash of the row, so partitioning
    is deterministic across task retries. ``strategy`` is the join hint.

    Rows are counted per key first, unless ``lookup_df`` is a materialized aggregate of ``df`` whose
    ``counted_in`` column already holds those counts.
    """
    rows_per_task = ROWS_PER_TASK.get(df.sparkSession)

    def find_hot_keys(counts_df: DataFrame, count_col: str) -> DataFrame:
        salts_df = counts_df.select(
            *keys, F.ceil(F.col(count_col) / rows_per_task).alias("_salts")
        )
        return salts_df.filter("_salts > 1")

    if counted_in:
        hot_keys_df = find_hot_keys(lookup_df, counted_in)
    else:
        hot_keys_df = materialize(
            find_hot_keys(df.groupBy(*keys).agg(F.count("*").alias("_rows")), "_rows")
        )
    hot_keys_bytes = hot_keys_df.agg(_estimate_size_in_bytes(hot_keys_df)).first()[0]
    if not hot_keys_bytes:
        return join_on(df, lookup_df.hint(strategy), keys, how)
    # There are fewer hot keys than tasks, so this is large only if ROWS_PER_TASK is far too low.
    if hot_keys_bytes <= BROADCAST_BYTES.default:
        hot_keys_df = F.broadcast(hot_keys_df)

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = join_on(df, hot_keys_df, keys, "left").select(
        *df.columns, F.pmod(_row_hash(df), num_salts).alias("_salt")
    )
    replicated_df = join_on(lookup_df, hot_keys_df, keys, "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return join_on(salted_df, replicated_df.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, casting any that contain maps to string because Spark cannot hash maps."""
    return F.xxhash64(
        *(
            F.col(name).cast("string") if "map<" in dtype else name
            for name, dtype in df.dtypes
        )
    )


def _estimate_size_in_bytes(table: DataFrame) -> Column:
    fixed_bytes = F.count("*") * (ROW_BYTES + FIELD_BYTES * len(table.columns))
    string_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    array_cols = [name for name, dtype in table.dtypes if dtype.startswith("array")]
    string_bytes = (total(F.octet_length(name)) for name in string_cols)
    array_bytes = (total(F.array_size(name)) * FIELD_BYTES for name in array_cols)
    return row_sum([fixed_bytes, *string_bytes, *array_bytes])
