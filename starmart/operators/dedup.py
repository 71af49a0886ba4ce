"""Keep one row per key, chosen by an explicit, total order.

The winner of each group is found with ``max(struct(...))``: Spark compares
structs field by field with nulls lowest, so the struct spells out the order
(ranking fields first, then every remaining column in table order as the
final tie-break). Being an aggregate, it is combined before its shuffle: a
hot key (one customer with a tenth of all rows) reaches the final aggregate as
one row per partition, never as one giant group.

For keys that cannot be hot (order ids: one order is one product), a
``row_number`` window does the same with a single sort and no partial step,
which is faster; ``hot_keys=False`` selects it.

Both sort whole rows. Rows are shuffled before that, as a task that reads a
file may hold millions of them, far more than fit into its memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that the rows of one key are dealt into before they are combined.
_PARTS_OF_KEY = 4


def spread_by_key(df: DataFrame, keys: Sequence[str], others: Sequence[str | Column]) -> DataFrame:
    """``df`` dealt into partitions of about equal size that hold a good part of each key's rows.

    ``others`` tell the rows of one key apart.
    """
    part = F.pmod(F.xxhash64(*others), F.lit(_PARTS_OF_KEY))
    return df.withColumn("_part", part).hint("rebalance", *keys, "_part").drop("_part")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = (),
                   columns: Sequence[str] | None = None, hot_keys: bool = True) -> DataFrame:
    """One row per distinct ``keys`` tuple (nulls form their own group).

    The row kept is greatest by ``order_by`` (all descending, nulls lowest),
    then greatest column by column over ``columns`` (default: every non-key
    column in table order). Returns ``keys`` followed by ``columns``.
    ``hot_keys=False`` uses a window instead of the skew-safe aggregate.
    """
    keys = list(keys)
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    if not hot_keys:
        if not all(isinstance(c, str) for c in order_by):
            raise TypeError("without hot_keys, order_by takes column names")
        by, ranking = ", ".join(f"`{k}`" for k in keys), ", ".join(f"`{c}` DESC NULLS LAST" for c in [*order_by, *payload])
        first = F.expr(f"row_number() OVER (PARTITION BY {by} ORDER BY {ranking})")
        return df.repartition(*keys).withColumn("_first", first).where("_first = 1").select(*keys, *payload)
    ranking = [(F.col(c) if isinstance(c, str) else c).alias(f"_rank{i}")
               for i, c in enumerate(order_by)]
    winner = F.max(F.struct(*ranking, *[F.col(c) for c in payload])).alias("_winner")
    return (spread_by_key(df, keys, order_by or payload).groupBy(*keys).agg(winner)
            .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in payload]))
