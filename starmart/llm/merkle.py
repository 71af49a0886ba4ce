"""A Merkle manifest of a dataset: hashes that prove a row belongs to it, unchanged.

The rows of each tree are hashed and put in order. While a level has several nodes, every
``FANOUT`` successive ones become the hash of their concatenation; the last run may be
shorter. The trees' own roots form one more tree in the same way, whose root stands for
the whole dataset.

Only every ``STRIDE``-th level is stored, cut into aligned subtrees of ``FANOUT ** STRIDE``
nodes: one row each, below one node of the next stored level. The levels between are
hashed again from that row when proofs are asked for, and forgotten. A proof is a node's
siblings, level by level up to the root, so it is found from the top down: each
subtree's row meets the proof of its own top node, and the proofs of its nodes extend that.

Hashes are SHA-256 in lower-case hex; parents hash their children's hex text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.sharding import number_rows
from starmart.session import new_work_dir

FANOUT = 8
STRIDE = 3
SPAN = FANOUT ** STRIDE
STEP = "struct<left:string,right:string>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_hash(columns: Sequence[Column]) -> Column:
    """The hash of a row's values: ``-`` for null, else the value's size in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


@dataclass(frozen=True)
class Forest:
    """Trees of one kind: a folder for each stored level, from the leaves up."""
    levels: list[str]


@dataclass(frozen=True)
class Manifest:
    trees: Forest
    top: Forest
    root: str | None  # None without rows


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: digest(F.array_join(F.slice(nodes, run * FANOUT + 1, F.lit(FANOUT)), "")))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """Subtrees with ``_height``, the levels above their nodes, and the nodes of each as ``_level0`` and up.

    A subtree that is not full and the first of its tree is all of it: it ends where one node is left.
    """
    size = F.size("nodes")
    height = F.lit(STRIDE)
    for h in reversed(range(STRIDE)):
        height = F.when((F.col("subtree") == 0) & (size <= FANOUT ** h), h).otherwise(height)
    out = subtrees.withColumns({"_height": height, "_level0": F.col("nodes")})
    for h in range(STRIDE):
        above = F.when(F.col("_height") > h, _parents(F.col(f"_level{h}"))).otherwise(F.col(f"_level{h}"))
        out = out.withColumn(f"_level{h + 1}", above)
    return out


def _store(rows: DataFrame, folder: str) -> DataFrame:
    """Write numbered nodes (tree, place, node, item) as aligned subtrees."""
    subtree = F.floor(F.col("place") / SPAN).cast("long")
    found = rows.groupBy("tree", subtree.alias("subtree")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("_own"))
    found.select("tree", "subtree", F.col("_own.node").alias("nodes"), F.col("_own.item").alias("items")) \
        .write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _grow(rows: DataFrame, folder: str) -> tuple[Forest, DataFrame]:
    """Store the levels above ``rows`` (tree, place, node, item); returns them and each tree's root."""
    levels = []
    while True:
        levels.append(f"{folder}/level-{len(levels) * STRIDE}")
        stored = _store(rows, levels[-1])
        rows = _with_levels(stored).select("tree", F.col("subtree").alias("place"),
                                           F.element_at(f"_level{STRIDE}", 1).alias("node"), F.lit(0).alias("item"))
        if stored.where("subtree > 0").isEmpty():
            return Forest(levels), rows.select("tree", "node")


def _in_order(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0."""
    ordered = rows.repartitionByRange("tree", *order_by).sortWithinPartitions("tree", *order_by)
    return number_rows(ordered, shard="tree", name="place")


def build_manifest(rows: DataFrame, tree: str, leaf: Column, order_by: str, keep: Sequence[Column] = ()) -> Manifest:
    """Store the manifest of ``rows``: a tree for each value of ``tree`` (null first, then in byte order).

    A tree's leaves are ``leaf`` (a hash) in ascending order of ``order_by``, nulls first and ties by
    hash; equal rows are leaves each. ``keep`` columns are stored with the leaves, for ``proofs``. Empty
    rows have no root.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "manifest")
    named = F.when(F.col(tree).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree).cast("string")))
    item = F.struct(F.col(order_by).alias("key"), *keep)
    # Written first: texts are hashed once, though the rows are sampled and then put in order.
    rows.select(named.alias("tree"), leaf.alias("node"), item.alias("item")).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves").withColumn("_key", F.col("item.key"))
    trees, roots = _grow(_in_order(leaves, ["_key", "node"]), f"{folder}/trees")
    # One row for each tree.
    crowns = roots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "node")
    top, root = _grow(_in_order(crowns, ["item"]), f"{folder}/top")
    found = root.first()
    return Manifest(trees, top, found["node"] if found else None)


def _step(nodes: Column, at: Column) -> Column:
    """The siblings of node ``at`` (from 0) of a level, those to its left and to its right."""
    first = F.floor(at / FANOUT).cast("int") * FANOUT
    return F.struct(F.array_join(F.slice(nodes, first + 1, at - first), "").alias("left"),
                    F.array_join(F.slice(nodes, at + 2, first + (FANOUT - 1) - at), "").alias("right"))


def _open(subtrees: DataFrame, above: DataFrame,
          outcome: Callable[[Column, Column, Column], Sequence[Column]]) -> DataFrame:
    """``outcome(item, node, proof)`` for every node, given the proofs of the subtrees' own top nodes.

    ``above`` has tree, place, proof and root.
    """
    tops = above.select("tree", F.col("place").alias("subtree"), F.col("proof").alias("_above"), "root")
    held = _with_levels(subtrees.join(tops, ["tree", "subtree"]))

    def result(node, i):
        steps = [_step(F.col(f"_level{h}"), F.floor(i / FANOUT ** h).cast("int")) for h in range(STRIDE)]
        proof = F.concat(F.slice(F.array(*steps), F.lit(1), F.col("_height")), F.col("_above"))
        # Bound to a name first: the proof is then put together once for all that is made of it.
        made = F.transform(F.array(proof), lambda p: F.struct(*outcome(F.get(F.col("items"), i), node, p),
                                                              i.alias("_at")))
        return F.get(made, F.lit(0))

    results = held.select("tree", "subtree", "root", F.explode(F.transform("nodes", result)).alias("_r"))
    place = (F.col("subtree") * SPAN + F.col("_r._at")).alias("place")
    return results.select("tree", place, "root", "_r.*").drop("_at")


def _descend(spark: SparkSession, forest: Forest, above: DataFrame, outcome) -> DataFrame:
    for folder in reversed(forest.levels[1:]):
        above = _open(spark.read.parquet(folder), above, lambda item, node, proof: [proof.alias("proof")])
    return _open(spark.read.parquet(forest.levels[0]), above, outcome)


def proofs(spark: SparkSession, manifest: Manifest,
           outcome: Callable[[Column, Column, Column], Sequence[Column]] | None = None) -> DataFrame:
    """For every leaf its tree's root as ``root`` and what ``outcome(item, leaf, proof)`` makes of its proof.

    ``item`` holds the ``key`` and the kept columns. Proofs are longer than most rows, so reduce them in
    ``outcome`` where you can; by default the columns are item, leaf and proof.
    """
    outcome = outcome or (lambda item, leaf, proof: [item.alias("item"), leaf.alias("leaf"), proof.alias("proof")])
    start = spark.range(1).select(F.lit("").alias("tree"), F.col("id").alias("place"),
                                  F.array().cast(f"array<{STEP}>").alias("proof"), F.lit("").alias("root"))
    crowns = _descend(spark, manifest.top, start, lambda item, node, proof: [
        item.alias("_tree"), node.alias("_root"), proof.alias("proof")])
    crowns = crowns.select(F.col("_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                           F.col("_root").alias("root"))
    return _descend(spark, manifest.trees, crowns, outcome).drop("tree", "place")
