"""What each of several filters removes from a corpus, in every order they could run in.

A document's failures are a mask with one bit for each filter. Whatever the order, a filter removes the
documents that have its bit and none of an earlier filter's, so counts of documents by mask
answer for all orders at once, and counts of parts add up.

One filter drops repeated texts: those equal to the text of a smaller id. To spare most texts the
shuffle, a counting Bloom sketch of their hashes comes first: where one of a text's counters stands at
one, no other text has its hash, so it is surely unique. Only the rest is grouped by full
text for the smallest id of each.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import mix
from starmart.session import new_work_dir, ship_code

SEGMENT_BITS = 18
PROBES = 3


def _counters(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The counters of each hash, one row for each probe."""
    steps = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return mix(hashes.view(np.uint64)[None, :] + steps) >> np.uint64(64 - bits)


def repeat_sketch(hashes: DataFrame, rows: int, max_bytes: int = 128 << 20) -> np.ndarray:
    """Which counters of a counting Bloom sketch of ``hashes`` (one long column) stand at two or more.

    It has about 8 counters for each of ``rows``, one bit each here, but takes ``max_bytes`` at most; with
    more rows than that serves, it clears fewer of them. Counters that hold a hash many tasks share are added
    up within each task first, so a text in a third of the rows weighs no more than others.
    """
    bits = min(max(SEGMENT_BITS, int(8 * max(rows, 1) - 1).bit_length()), (8 * max_bytes).bit_length() - 1)

    def partial(batches):
        held, size = [], 0

        def flush():
            at, count = np.unique(np.concatenate(held), return_counts=True)
            at = np.repeat(at, np.minimum(count, 2))
            segment = (at >> np.uint64(SEGMENT_BITS)).astype(np.int64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1, [len(at)]])
            low = (at & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32)
            for k in range(0, len(cuts) - 1, 1024):
                part = list(zip(cuts[k:k + 1024], cuts[k + 1:k + 1025]))
                yield pa.record_batch({"segment": pa.array([segment[a] for a, _ in part], pa.int64()),
                                       "counters": pa.array([low[a:b].tobytes() for a, b in part], pa.binary())})

        for batch in batches:
            if batch.num_rows:
                held.append(_counters(np.asarray(batch.column(0)), bits).ravel())
                size += len(held[-1])
            if size > 1 << 22:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    def merged(batches):
        own, count = None, None
        for batch in batches:
            for segment, counters in zip(batch.column(0).to_pylist(), batch.column(1)):
                if segment != own:
                    if count is not None:
                        yield _packed(own, count)
                    own, count = segment, np.zeros(1 << SEGMENT_BITS, np.uint8)
                at, times = np.unique(np.frombuffer(counters.as_buffer(), np.uint32), return_counts=True)
                count[at] = np.minimum(count[at] + times, 2)
        if count is not None:
            yield _packed(own, count)

    parts = hashes.mapInArrow(partial, "segment long, counters binary")
    full = (parts.repartition("segment").sortWithinPartitions("segment")
            .mapInArrow(merged, "segment long, repeats binary"))
    sketch = np.zeros((1 << bits - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    # At most max_bytes in all, fetched a partition at a time.
    for row in full.toLocalIterator():
        sketch[row["segment"]] = np.frombuffer(row["repeats"], np.uint8)
    return sketch.ravel()


def _packed(segment: int, count: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"segment": pa.array([segment], pa.int64()),
                            "repeats": pa.array([np.packbits(count > 1).tobytes()], pa.binary())})


def mark_repeats(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text_hash, ...) with ``repeats``: whether a smaller id of ``docs`` has the same text.

    ``text_hash`` is the xxhash64 of the text, null texts counting as empty. Null ids are neither smaller nor
    marked; rows that share both id and text are not each other's repeats.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(repeat_sketch(rows.select("text_hash"), rows.count()))

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        sketch = shared.value
        at = _counters(hashes.to_numpy(), (8 * len(sketch)).bit_length() - 1)
        return pd.Series(((sketch[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=0))

    text = F.coalesce("text", F.lit(""))
    possible = docs.select("doc_id", text.alias("text")).where(may_repeat(F.xxhash64("text")))
    # Equal texts are combined within each task before they are shuffled.
    first = (possible.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
             .groupBy("doc_id").agg(F.collect_set(F.xxhash64("text")).alias("_first")))
    marked = rows.withColumn("_may", may_repeat("text_hash")).join(first, "doc_id", "left")
    is_first = F.coalesce(F.array_contains("_first", F.col("text_hash")), F.lit(False))
    return marked.withColumn("repeats", F.col("_may") & F.col("doc_id").isNotNull() & ~is_first).drop("_may", "_first")


def text_failures(text: Column) -> dict[str, Column]:
    """Which rules of well-formed prose a text fails; words are runs of anything but white space."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    return {
        "short": F.size(words) < 200,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "capitals": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (their source), failure mask and label.

    Bit i of ``mask`` is the i-th filter: too short, repetitive, many capitals, symbols, repeats. ``good`` and
    ``toxic`` count those that ``labels`` (doc_id, quality, toxic) says are so. Null texts are empty; a null
    source is the part with the empty name.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "filters")
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures(F.col("text")).values())]
    # Texts are read once for this narrow table, and once more for those that may repeat.
    (docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
     .select("doc_id", "part", F.xxhash64("text").alias("text_hash"), sum(bits[1:], bits[0]).alias("mask"))
     .write.parquet(f"{folder}/masks"))
    rows = mark_repeats(docs, spark.read.parquet(f"{folder}/masks"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("_good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("_toxic"))
    return (rows.join(known, "doc_id", "left")
            .groupBy("part", (F.col("mask") + F.when(F.col("repeats"), 1 << len(bits)).otherwise(0)).alias("mask"))
            .agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("_good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("_toxic"), F.lit(0)).alias("toxic")))


def audit_orders(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every order of ``filters`` applied to ``counts``, a row for each part, order and step.

    ``kept`` documents are left after the step; ``removed`` ones go in it; ``redundant`` ones would, had an
    earlier filter not taken them; ``unique_fails`` fail this filter only; ``good_lost`` and ``toxic_lost`` are the
    removed ones with these labels. ``shapley`` adds up what the filter removes over all orders.
    """
    steps = []
    for order in itertools.permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, 1 << f, before))
            before |= 1 << f
    plan = F.from_json(F.lit("[" + ",".join(
        f'{{"filter_order":"{o}","step":{s},"own":{own},"before":{b}}}' for o, s, own, b in steps) + "]"),
        "array<struct<filter_order:string,step:int,own:int,before:int>>")
    orders = len(steps) // len(filters)
    mask, own, before = F.col("mask"), F.col("own"), F.col("before")
    fails, earlier = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0
    # Of the filters a document fails, each comes first in an equal share of the orders.
    share = F.expr(f"{orders} div greatest(bit_count(mask), 1)")

    def total(rows, weight="documents"):
        return F.sum(F.when(rows, F.col(weight) if isinstance(weight, str) else weight).otherwise(0)).cast("long")

    # A part has one row for each mask at most, so the steps multiply a table of bounded size.
    return (counts.select("*", F.explode(plan).alias("_s")).select(*counts.columns, "_s.*")
            .groupBy("part", "filter_order", "step").agg(
                total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"),
                total(fails & earlier).alias("redundant"), total(mask == own).alias("unique_fails"),
                total(fails & ~earlier, "good").alias("good_lost"),
                total(fails & ~earlier, "toxic").alias("toxic_lost"),
                total(fails, F.col("documents") * share).alias("shapley")))
