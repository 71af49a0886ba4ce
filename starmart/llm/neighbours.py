"""Nearest neighbours with an inverted multi-index.

Vectors are cut into two halves and each half is quantised by its own codebook, so ``cells``
centroids a half make cells * cells cells. A query visits cells in the order
of their summed distance to its two halves, which a heap over centroid pairs gives
without computing all sums, until the cells visited hold enough vectors.
The vectors of those cells are then ranked by their true distance.

Equal vectors are one entry with the smallest ids; a group of copies of any size
costs no more than one vector.

``visit`` trades time for recall. Vectors without clusters need a large share: on 50,000 random unit
vectors of 64 dimensions, 0.4 finds 96 of 100 true neighbours and 0.1 finds 70.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir, ship_code


@dataclass
class Codebooks:
    """Centroids of the left and the right half."""

    left: np.ndarray
    right: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.left.shape[1]
        return _squared(vectors[:, :cut], self.left), _squared(vectors[:, cut:], self.right)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T), 0)


def _means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centroids = points[np.random.default_rng(3).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmin(_squared(points, centroids), 1)
        size = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, points)
        centroids = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centroids)
    return centroids


def cells_by_distance(left: np.ndarray, right: np.ndarray):
    """Pairs (i, j) in rising order of left[i] + right[j], by a heap over the sorted halves."""
    order_l, order_r = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen = [(left[order_l[0]] + right[order_r[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield order_l[i], order_r[j]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(order_l) and b < len(order_r) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[order_l[a]] + right[order_r[b]], a, b))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there, finite in all components and not all zero."""
    v = F.transform(column, lambda x: x.cast("double"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.withColumn(column, v).where(
        F.coalesce(sound, F.lit(False)) & F.exists(column, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, cells: int = 128,
                       visit: float = 0.4, least: int = 2_000, sample: int = 20_000,
                       part: int = 4_096) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` for each of ``queries``, itself left out.

    Both have ``vec_id`` and ``embedding``, vectors of one length. Gives query_id, rank (from 1), vec_id and
    score, the Euclidean distance; ties go to the smaller id. The codebooks are fitted on at most ``sample`` vectors; a
    query visits cells until they hold ``visit`` of all different vectors and at least ``least``.
    Vectors that are null, zero or not finite take no part, nor do those of another length than most have (of
    equally frequent lengths, the smaller counts). No usable vector: no rows.
    Rows that share a vec_id and differ in their vector are vectors of their own.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    wanted = "query_id long, rank int, vec_id long, score double"
    # Only the k + 1 smallest ids of equal vectors can be in an answer, one of them being the query.
    sound = usable(vectors.select("vec_id", "embedding")).where("vec_id is not null")
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], wanted)
    distinct = _smallest_ids(sound.where(F.size("embedding") == length["n"]), k + 1)
    asked = usable(queries.select("vec_id", "embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") == length["n"])).distinct()
    fitted = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).toPandas()
    points = np.stack(fitted["embedding"].to_numpy())
    cut = (points.shape[1] + 1) // 2
    # 2 * cells centroids: bounded.
    shared = spark.sparkContext.broadcast(Codebooks(_means(points[:, :cut], cells), _means(points[:, cut:], cells)))

    def place(batches):
        for rows in batches:
            left, right = shared.value.distances(np.stack(rows["embedding"].to_numpy()))
            yield rows.assign(left=left.argmin(1).astype(np.int32), right=right.argmin(1).astype(np.int32))

    placed = distinct.mapInPandas(
        place, "embedding array<double>, ids array<long>, left int, right int").checkpoint()
    # At most cells * cells rows.
    held = {(r["left"], r["right"]): r["count"] for r in placed.groupBy("left", "right").count().collect()}
    enough = max(least, int(np.ceil(visit * sum(held.values()))))
    counts = spark.sparkContext.broadcast(held)

    def route(batches):
        for rows in batches:
            for start in range(0, len(rows), 256):
                some = rows.iloc[start:start + 256]
                out = []
                for question, v, l, r in zip(some["question"], some["embedding"],
                                             *shared.value.distances(np.stack(some["embedding"].to_numpy()))):
                    own, total = {}, 0
                    for i, j in cells_by_distance(l, r):
                        if n := counts.value.get((i, j), 0):
                            own.setdefault(i, []).append(j)
                            total += n
                            if total >= enough:
                                break
                    out += [(question, v, i, js) for i, js in own.items()]
                yield pd.DataFrame(out, columns=["question", "embedding", "left", "cells"])

    questions = asked.select("embedding").distinct().withColumn("question", F.xxhash64("embedding"))
    # A given number: few questions are few bytes, but each takes its time, so they must not be put together.
    visits = (questions.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "question")
              .mapInPandas(route, "question long, embedding array<double>, left int, cells array<int>").checkpoint())
    # The cells of one left centroid meet their visitors in parts: so many vectors and so many queries at a time.
    rows_of = placed.groupBy("left").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    sizes = F.broadcast(rows_of.join(visits.groupBy("left").agg(
        F.ceil(F.count(F.lit(1)) / part).cast("int").alias("turns")), "left"))
    entries = placed.join(sizes, "left").select(
        "left", F.pmod(F.xxhash64("embedding"), F.col("parts")).alias("part"),
        F.explode(_up_to("turns")).alias("turn"), "embedding", "ids", "right")
    callers = visits.join(sizes, "left").select(
        "left", F.explode(_up_to("parts")).alias("part"),
        F.pmod("question", F.col("turns")).alias("turn"), "question", "embedding", "cells")

    def rank(entries: pd.DataFrame, callers: pd.DataFrame) -> pd.DataFrame:
        out = {"question": [], "score": [], "ids": []}
        if len(entries) and len(callers):
            all_, ids = np.stack(entries["embedding"].to_numpy()), entries["ids"].to_numpy()
            right = entries["right"].to_numpy()
            for question, v, cells in zip(callers["question"], callers["embedding"], callers["cells"]):
                own = np.flatnonzero(np.isin(right, cells))
                score = np.sqrt(((all_[own] - v) ** 2).sum(1))
                # All that tie with the last are kept for the final ranking.
                last = np.partition(score, k)[k] if len(score) > k + 1 else np.inf
                for i in np.flatnonzero(score <= last):
                    out["question"].append(question)
                    out["score"].append(score[i])
                    out["ids"].append(ids[own[i]])
        return pd.DataFrame(out)

    keys = ["left", "part", "turn"]
    found = (entries.groupBy(*keys).cogroup(callers.groupBy(*keys))
             .applyInPandas(rank, "question long, score double, ids array<long>"))
    near = F.struct("score", "vec_id")
    flat = found.select("question", "score", F.explode("ids").alias("vec_id"))
    # k + 1 answers for each question, found part by part.
    best = flat.groupBy("question").agg(F.slice(F.sort_array(F.collect_list(near)), 1, k + 1).alias("found"))
    # A query leaves itself out; equal queries share a question.
    who = asked.select(F.col("vec_id").alias("query_id"), F.xxhash64("embedding").alias("question"))
    answers = who.join(best, "question").select("query_id", F.posexplode(F.slice(
        F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)).alias("at", "near"))
    return answers.select("query_id", (F.col("at") + 1).cast("int").alias("rank"),
                          F.col("near.vec_id").alias("vec_id"), F.col("near.score").alias("score"))


def _up_to(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1)


def _smallest_ids(vectors: DataFrame, n: int) -> DataFrame:
    """Different vectors, each with its ``n`` smallest ids.

    Equal vectors are first gathered in up to 64 parts, of which each keeps ``n`` ids.
    """
    def smallest(ids):
        return F.slice(F.sort_array(ids), 1, n).alias("ids")

    parts = vectors.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("_part")).agg(
        smallest(F.collect_set("vec_id")))
    return parts.groupBy("embedding").agg(smallest(F.array_distinct(F.flatten(F.collect_list("ids")))))
