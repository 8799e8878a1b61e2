"""Approximate distinct counts using compact, storable and mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%, so an estimate that is
# off by 5% would be a six-sigma event. Cardinalities up to about 1,000 are nearly exact.
LOG2_REGISTERS = 14


def build_sketch(identifier: ColumnOrName) -> Column:
    """Aggregate identifiers into a HyperLogLog sketch."""
    return F.hll_sketch_agg(identifier, LOG2_REGISTERS)


def estimate_union_cardinality(sketch: ColumnOrName) -> Column:
    """Return an aggregate that merges the sketches and estimates their distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
