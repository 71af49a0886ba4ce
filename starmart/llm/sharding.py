"""Stable shards for keyed rows by jump consistent hashing, with built-in functions only.

A key's own sequence of pseudo-random draws makes it jump from shard to shard, each jump
to a higher one; it stays where the next jump would leave the shards there
are. No table of the ring is kept, the shards get near equal numbers of keys,
and appending a shard moves only the keys that jump into it, one in n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key; null counts as one more key.

    Every jump rises by one at least, so no key needs more draws than there are shards.
    """
    def draw(step):  # in (0, 1], from 53 bits of the hash
        return (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))

    def jump(state, step):
        after = F.least(F.floor((state["next"] + 1) / draw(step)), F.lit(1 << 40)).cast("long")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), after.alias("next")))

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump,
                       lambda state: state["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """``rows`` with the shard of each; a column called ``name`` is replaced."""
    return rows.withColumn(name, jump_hash(F.col(key), shards))


def number_rows(rows: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps within each shard; a column called ``name`` is replaced.

    Each input partition's share of a shard is numbered by itself, above the
    counts of the partitions before it, so no task holds more of a shard than one
    partition brought. The rows are checkpointed: counts and numbers then see
    the same split, also when an executor is lost. Select narrow columns first.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c != name]
    split = rows.select(*kept, F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_order")).checkpoint()
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and partition.
    offsets = split.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col(shard).alias("_shard"), F.col("_part").alias("_from"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    own = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_order")) - 1
    numbered = split.withColumn("_own", own)
    return (numbered.join(offsets, (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_from")))
            .select(*kept, (F.col("_offset") + F.col("_own")).cast("long").alias(name)))
