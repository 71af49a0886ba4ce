"""Dense surrogate keys issued in natural-key order, without one-task windows.

New members are range-partitioned and sorted by their natural key, so the
i-th member overall is found from its position inside its partition plus the
number of members in all earlier partitions. The sorted set is checkpointed
first: the positions and the per-partition counts must come from the same
split, and a reliable checkpoint keeps that split fixed even if an executor
is lost and the work is recomputed. Only the per-partition counts (one row per
partition, so bounded by the partition count) are combined in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row position below


def assign_dense_keys(df: DataFrame, order_by: Sequence[str], base: int | Column, key: str) -> DataFrame:
    """Add ``key`` = base + 1, base + 2, ... in ascending ``order_by`` (byte order for text).

    Rows of ``df`` should be distinct in ``order_by``. The keys do not depend on
    how the work is split.
    """
    base_col = base if isinstance(base, Column) else F.lit(int(base)).cast("bigint")
    ordered = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    located = (ordered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition of ``ordered``: its size is bounded by the partition count.
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn(key, (base_col + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest key issued so far, 0 when there is none (a one-row aggregate)."""
    return int(df.agg(F.coalesce(F.max(key).cast("bigint"), F.lit(0).cast("bigint"))).first()[0])
