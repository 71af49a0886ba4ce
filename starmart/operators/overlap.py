"""How many members every two items share, without pairing a member's items in the shuffle.

Members are dealt into parts, and each part counts its own pairs, so any number of members of the same two items leave
one row for each part. Only the items of a member with very many are also dealt into blocks, and its pairs are counted
for two blocks at a time. So most rows are sent once, however many items there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ship_code

# Pairs expanded in memory at a time.
_SLICE = 1 << 21


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once with the sum of its counts."""
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def _count_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of different items of the group's two blocks with the number of members they share."""
    same = rows["lo"].iat[0] == rows["hi"].iat[0]
    item, names = pd.factorize(rows["item"], sort=True)
    member, _ = pd.factorize(rows["member"])
    # Within two blocks, an item of the first meets those of the second; within one, an item meets the later ones.
    side = np.zeros(len(rows), np.int64) if same else (rows["block"] == rows["hi"]).to_numpy().astype(np.int64)
    order = np.lexsort((item, side, member))
    item, member, side = item[order], member[order], side[order]
    stop = np.searchsorted(member, member, side="right")
    start = np.arange(len(item)) + 1 if same else np.searchsorted(member * 2 + side, member * 2 + 1)
    partners = np.where(side == 0, stop - start, 0)
    pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum(partners)
    first = kept = 0
    while first < len(item):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _SLICE, side="right")))
        n = partners[first:last]
        left = np.repeat(item[first:last], n)
        at = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[first:last], n)
        new, times = np.unique(left * len(names) + item[at], return_counts=True)
        pairs.append(new)
        counts.append(times)
        # Summed whenever they have doubled, so few more are held than there are different pairs.
        if sum(map(len, pairs)) > 2 * kept + _SLICE:
            summed = _summed(pairs, counts)
            pairs, counts, kept = [summed[0]], [summed[1]], len(summed[0])
        first = last
    found, shared = _summed(pairs, counts)
    return pd.DataFrame({"item": names[found // len(names)], "other": names[found % len(names)], "shared": shared})


def _dealt(rows: DataFrame, item: str, member: str, block_items: int, part_rows: int, part_pairs: int) -> DataFrame:
    """The rows to count, each with its part and the two blocks it is counted for: once unless its member has blocks."""
    baskets = (rows.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna()
               .groupBy("member").agg(F.collect_set("item").alias("items")).withColumn("size", F.size("items")))
    in_block = F.least("size", F.lit(block_items)).cast("double")
    size, pairs = baskets.agg(F.coalesce(F.sum("size"), F.lit(0)),
                              F.coalesce(F.sum(F.col("size") * in_block / 2), F.lit(0.0))).first()
    parts = max(1, -(-size // part_rows), int(pairs // part_pairs))
    blocks = F.ceil(F.col("size") / block_items).cast("int")
    dealt = (baskets.select("member", blocks.alias("blocks"), F.explode("items").alias("item"))
             .withColumns({"part": F.pmod(F.xxhash64("member"), F.lit(parts)),
                           "block": F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")}))
    return dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "item", "member", "part", "block", F.least("block", "met").alias("lo"), F.greatest("block", "met").alias("hi"))


def shared_members(rows: DataFrame, item: str, member: str, block_items: int = 2048,
                   part_rows: int = 1_000_000, part_pairs: int = 1 << 25) -> DataFrame:
    """``item``, ``other`` and ``shared``: each pair of different items with a common member, once.

    ``item`` must be a long column. Nulls take no part, and repeated rows count once. A part gets about ``part_rows``
    rows and ``part_pairs`` pairs. A member of more than ``block_items`` items has them dealt into blocks of that size.
    """
    ship_code(rows.sparkSession)
    met = _dealt(rows, item, member, block_items, part_rows, part_pairs)
    counted = met.groupBy("part", "lo", "hi").applyInPandas(_count_shared, "item long, other long, shared long")
    return (counted.groupBy(F.least("item", "other").alias("item"), F.greatest("item", "other").alias("other"))
            .agg(F.sum("shared").alias("shared")))
