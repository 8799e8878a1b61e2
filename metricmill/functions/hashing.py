"""Hash-based bucket assignment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName, as_column

# Spark's xxhash64 starts from seed 42 and seeds each argument with the previous argument's hash.
# This is the only 64-bit value that hashes to 0, so the next argument is hashed with seed 0.
_ZERO_SEED_PREFIX = -365884300664092260


def hash_bucket(identifier: ColumnOrName, num_buckets: int) -> Column:
    """Return the standard unsigned XXH64 (seed 0) of a 64-bit identifier, modulo ``num_buckets``.

    Assignments therefore match those of other systems that bucket by XXH64.
    """
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    signed_hash = F.xxhash64(
        F.lit(_ZERO_SEED_PREFIX), as_column(identifier).cast("bigint")
    )
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (F.pmod(signed_hash, num_buckets) + unsigned_offset) % num_buckets
