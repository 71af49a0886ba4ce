"""Groups of documents that share most of their word shingles, by an exact Jaccard join.

Documents link when their sets of shingles have at least ``percent`` of their union in common. Steps:

1. Texts of equal sets are one class from here on, so exact copies cost nothing more.
2. Two linked sets share a shingle among the first (100 - percent) % of each, in any one order of all
   shingles. Those shingles are the keys under which classes meet. The order puts
   shingles that many documents hold last, so common passages make no large groups.
3. Long texts meet by chance, too, and ever more often in a larger corpus. So they bring some more shingles, of
   which any two that link share several. Two sets that meet at too few keys, all of them held by few sets, are
   left out before any signature is moved; so is a set that meets all others at too few.
4. In each group, signature trees find the pairs that may be similar. Large groups are split into
   parts and each two parts meet in a task of their own. Classes that share the same largest
   group are compared there only.
5. The pairs' whole sets are compared. Linked classes are joined into components.

Large groups of near copies would give a pair for any two members. So the trees first give
only those that hold a group of very similar signatures together; if all of them turn out linked, the pairs
left out could add nothing. A second pass takes the groups where one did not, and gives all pairs between the
components found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import packed, signature_tree
from starmart.llm import text as T
from starmart.llm.components import connected_components
from starmart.session import ensure_checkpoint_dir, new_work_dir, ship_code

_BITS = 1024
# Larger sets fill the bitmap; they also have a count for each bit.
_LONG = 800
# Keys held by so few sets are counted for each two of them: at most 1.5 rows for each set.
_FEW = 4
# What tells groups apart, and the two parts of a large one that meet.
_GROUP = ["key", "part_a", "part_b"]
_KEYS = {"key": np.uint64, "node": np.int64, "n": np.uint32, "place": np.uint32}


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows from a table in the shared work folder; it takes less room there than a checkpoint."""
    folder = new_work_dir(rows.sparkSession, "similar")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _sets(piece: pa.RecordBatch, size: int):
    """Shingles of each text, where they begin, and a hash of each whole set."""
    members, first = T.shingles(T.words(piece.column("text")), size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(members + np.uint64(1)), dtype=np.uint64)])
    count = np.diff(first)
    node = T.mix(np.diff(sums[first]) + count.astype(np.uint64)).view(np.int64)
    return members, first, count, node


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """For each document its set's size, hash and signature; and shingles that repeat, as rows without ``node``."""
    def compute(batches):
        held, total = [], 0

        def repeated():
            shingle = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
            times = np.diff(np.append(first, len(shingle)))
            often = times >= 4
            n = int(often.sum())
            return pa.record_batch({
                "doc_id": pa.array(shingle[first[often]].view(np.int64)), "n": pa.array(times[often]),
                "node": pa.nulls(n, pa.int64()), "bits": pa.nulls(n, pa.binary()),
                "counts": pa.nulls(n, pa.binary()), "shingle": pa.array([True] * n, pa.bool_())})

        for piece in T.slices(batches):
            members, first, count, node = _sets(piece, size)
            hits = np.bincount(T.owners(first) * _BITS + (members % np.uint64(_BITS)).astype(np.int64),
                               minlength=piece.num_rows * _BITS).reshape(-1, _BITS)
            counted = (count >= _LONG) & (hits.max(1) < 256)
            yield pa.record_batch({
                "doc_id": piece.column("doc_id"), "n": pa.array(count), "node": pa.array(node, mask=count == 0),
                "bits": pa.array([b.tobytes() for b in np.packbits(hits > 0, axis=1)], pa.binary()),
                "counts": pa.array([h.astype(np.uint8).tobytes() if c else None for h, c in zip(hits, counted)],
                                   pa.binary()),
                "shingle": pa.array([False] * piece.num_rows)})
            held.append(members)
            total += len(members)
            if total > 4_000_000:
                yield repeated()
                held, total = [], 0
        if total:
            yield repeated()

    return docs.mapInArrow(compute, "doc_id long, n long, node long, bits binary, counts binary, shingle boolean")


def _needed(n: np.ndarray) -> np.ndarray:
    """How many keys a set of ``n`` shares with any it links to that is no smaller."""
    return 1 + n // 64


def _keys(docs: DataFrame, size: int, percent: int, common, buckets: int) -> DataFrame:
    """The keys of each document's set, packed by bucket."""
    def compute(batches):
        frequent = common.value
        sieve = np.zeros(1 << 20, bool)
        sieve[frequent >> np.uint64(32)] = True
        for piece in T.slices(batches, max_bytes=4 << 20):
            members, first, count, node = _sets(piece, size)
            if not len(members):
                continue
            owner = T.owners(first)
            late = sieve[members >> np.uint64(32)]
            late[late] = np.isin(members[late], frequent)
            # Members are sorted by hash within a text; the frequent ones go behind the others.
            order = np.argsort(owner * 2 + late, kind="stable")
            place = np.arange(len(members)) - np.repeat(first[:-1], count)
            # A set of n has at least percent * n / 100 members in common with any it links to.
            kept = place < (count - (percent * count + 99) // 100 + _needed(count))[owner]
            key, own = members[order][kept], node[owner[kept]]
            yield packed.pack((key % np.uint64(buckets)).astype(np.int32), {
                "key": key, "node": own, "n": count[owner[kept]].astype(np.uint32), "place": place[kept].astype(np.uint32)})

    return docs.mapInArrow(compute, packed.schema(_KEYS))


def _meetings(percent: int):
    def meetings(bucket: int, a: dict):
        """Keys of many sets with each set; of keys of few sets, each two sets with the number of keys they share."""
        order = np.lexsort((a["node"], a["key"]))
        key, node = a["key"][order], a["node"][order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node, order = key[new], node[new], order[new]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        met = np.repeat(size, size)
        n, rest = a["n"][order].astype(np.int64), (a["n"] - a["place"])[order].astype(np.int64)
        pairs = []
        for step in range(1, _FEW):
            i = np.flatnonzero((key[step:] == key[:-step]) & (met[step:] <= _FEW))
            j = i + step
            need = _needed(np.minimum(n[i], n[j]))
            # At each of the first keys that linked sets share, what follows must hold all they still have in common.
            room = (100 + percent) * (np.minimum(rest[i], rest[j]) + need - 1) >= percent * (n[i] + n[j])
            pairs.append(np.stack([node[i], node[j], need])[:, room])
        (low, high, need), times = np.unique(np.concatenate(pairs, axis=1), axis=1, return_counts=True)
        many = met > _FEW
        # The smallest set that one of n links to has percent * n / 100 members.
        least = _needed(percent * n[many] // 100)
        yield pa.record_batch({
            "key": pa.array(key[many].view(np.int64)), "node": pa.array(node[many]), "met": pa.array(met[many]),
            "other": pa.nulls(len(least), pa.int64()), "need": pa.array(least)})
        yield pa.record_batch({"key": pa.nulls(len(low), pa.int64()), "node": pa.array(low), "met": pa.array(times),
                               "other": pa.array(high), "need": pa.array(need)})
    return meetings


def _groups(found: DataFrame) -> DataFrame:
    """Groups of sets to compare (key, node, met): those of one key, and each two sets that share enough keys."""
    pairs = (found.where("other is not null").groupBy("node", "other")
             .agg(F.sum("met").alias("met"), F.first("need").alias("need")).checkpoint())
    of_few = (pairs.select("met", F.explode(F.array("node", "other")).alias("node"))
              .groupBy("node").agg(F.max("met").alias("of_few")))
    of_many = found.where("other is null")
    # With one other set, a set shares at most its keys of many sets and those of few that both hold.
    enough = (of_many.groupBy("node").agg(F.count(F.lit(1)).alias("of_many"), F.first("need").alias("need"))
              .join(of_few, "node", "left").where("of_many + coalesce(of_few, 0) >= need"))
    twos = pairs.where("met >= need").select(
        F.xxhash64("node", "other").alias("key"), F.explode(F.array("node", "other")).alias("node"),
        F.lit(2).cast("long").alias("met"))
    return of_many.join(enough, "node", "left_semi").select("key", "node", "met").unionByName(twos)


def _signed(groups: DataFrame, profiles: DataFrame) -> DataFrame:
    """``groups`` with the signature of each set; others' signatures are left where they are."""
    wanted = profiles.join(groups.select("node").distinct(), "node", "left_semi")
    return groups.join(wanted.select("node", "n", "bits", "counts").dropDuplicates(["node"]), "node")


def _enough(g: dict, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the pairs' counts leave room for the overlap they need; true where a set has none."""
    out = np.ones(len(i), bool)
    both = np.flatnonzero((g["long"][i] >= 0) & (g["long"][j] >= 0))
    for some in np.array_split(both, len(both) // 4096 + 1):
        a, b = i[some], j[some]
        overlap = np.minimum(g["counts"][g["long"][a]], g["counts"][g["long"][b]]).sum(1, dtype=np.int64)
        out[some] = (100 + percent) * overlap >= percent * (g["n"][a] + g["n"][b])
    return out


def _candidates(groups: DataFrame, percent: int, spare: bool) -> DataFrame:
    """Pairs (a, b) of sets that may be similar, with the group (``_GROUP``) that gave each.

    ``spare`` gives of very similar signatures only enough pairs to hold them together (``sure``).
    Otherwise pairs whose ``root`` is the same are left out.
    """
    names = [*_GROUP, "part", "node", "best", "root", "n", "bits", "counts"]

    def compare(g: dict, low: int, high: int):
        own = np.arange(low, high)
        own = own[np.argsort(g["n"][own], kind="stable")]
        a, b = own[g["part"][own] == g["part_a"][low]], own[g["part"][own] == g["part_b"][low]]
        x = signature_tree.build(g["n"][a], g["bits"][a])
        y = x if g["part_a"][low] == g["part_b"][low] else signature_tree.build(g["n"][b], g["bits"][b])
        if not len(a) or not len(b):
            return None
        i, j = signature_tree.matches(x, y, percent)
        i, j = a[i], b[j]
        # Two sets with the same largest group are compared in that one.
        wanted = (g["best"][i] != g["best"][j]) | (g["best"][i] == g["key"][i])
        wanted &= g["root"][i] != g["root"][j]
        i, j = i[wanted], j[wanted]
        enough = _enough(g, i, j, percent)
        i, j = i[enough], j[enough]
        if not spare or len(i) < 64:
            return i, j, np.zeros(len(i), bool)
        common = np.bitwise_count(g["bits"][i] & g["bits"][j]).sum(1)
        either = np.bitwise_count(g["bits"][i] | g["bits"][j]).sum(1)
        alike = common / np.maximum(either, 1)
        order = np.argsort(-alike, kind="stable")
        i, j, alike = i[order], j[order], alike[order]
        parent = {k: k for k in np.unique(np.concatenate([i, j])).tolist()}

        def root(k):
            while parent[k] != k:
                parent[k] = k = parent[parent[k]]
            return k

        kept, sure = [], []
        for k, (p, q, s) in enumerate(zip(i.tolist(), j.tolist(), alike.tolist())):
            p, q = root(p), root(q)
            if p != q:
                kept.append(k)
                sure.append(s >= percent / 100 + 0.02)
                if sure[-1]:
                    parent[p] = q
        return i[kept], j[kept], np.array(sure, bool)

    def compute(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            yield from groups_of(table, False)
            rest = table.slice(state["done"])
        if rest is not None and rest.num_rows:
            yield from groups_of(rest, True)

    state = {"done": 0}

    def groups_of(table: pa.Table, last: bool):
        g = {n: table.column(n).to_numpy() for n in names[:-2]}
        change = np.zeros(len(g["key"]), bool)
        for n in _GROUP:
            change[1:] |= g[n][1:] != g[n][:-1]
        cuts = np.flatnonzero(change)
        ends = np.append(cuts, len(change)) if last else cuts
        state["done"] = int(ends[-1]) if len(ends) else 0
        if not len(ends):
            return
        g["bits"] = np.frombuffer(b"".join(table.column("bits").slice(0, state["done"]).to_pylist()),
                                  np.uint64).reshape(-1, _BITS // 64)
        counts = table.column("counts").slice(0, state["done"]).to_pylist()
        g["long"] = np.cumsum([c is not None for c in counts]) - 1
        g["long"][[c is None for c in counts]] = -1
        g["counts"] = np.frombuffer(b"".join(c for c in counts if c), np.uint8).reshape(-1, _BITS)
        starts = np.append(0, ends[:-1])
        found = []
        small = ends - starts == 2
        # Most groups are of two sets: all of these at once.
        i = starts[small]
        if len(i):
            flat = signature_tree.Level(g["bits"], g["n"][:state["done"]], g["n"][:state["done"]],
                                        g["n"][:state["done"]] - np.bitwise_count(g["bits"]).sum(1).astype(np.int64))
            good = signature_tree.may_match(flat, i, flat, i + 1, percent) & (g["root"][i] != g["root"][i + 1])
            good &= (g["best"][i] != g["best"][i + 1]) | (g["best"][i] == g["key"][i])
            i = i[good]
            i = i[_enough(g, i, i + 1, percent)]
            found.append((i, i + 1, np.zeros(len(i), bool)))
        found += [f for low, high in zip(starts[~small], ends[~small]) if (f := compare(g, low, high)) is not None]
        if found:
            i, j, sure = map(np.concatenate, zip(*found))
            a, b = g["node"][i], g["node"][j]
            yield pa.record_batch({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b)),
                                   "sure": pa.array(sure), **{n: pa.array(g[n][i]) for n in _GROUP}})

    return (groups.select(names).repartition(*_GROUP).sortWithinPartitions(*_GROUP)
            .mapInArrow(compute, "a long, b long, sure boolean, key long, part_a int, part_b int"))


def _linked(docs: DataFrame, pairs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` with ``linked``, from the whole sets of one document of each class."""
    slots = 1 << 20
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    taken = nodes.join(classes, "node").select(F.col("first").alias("doc_id")).select(slot.alias("slot")).distinct()
    wanted = np.zeros(slots, bool)
    wanted[taken.toPandas()["slot"].to_numpy()] = True
    # One flag for each of 2**20 slots: it spares most texts the hashing and lets some more pass.
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def compute(batches):
        for batch in batches:
            batch = batch.filter(pa.array(shared.value[batch.column("slot").to_numpy()]))
            for piece in T.slices([batch]):
                members, first, _, node = _sets(piece, size)
                yield pa.record_batch({"node": pa.array(node), "members": pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(members.view(np.int64)))})

    sets = docs.select("text", slot.alias("slot")).mapInArrow(compute, "node long, members array<long>")
    sets = sets.join(nodes, "node").dropDuplicates(["node"]).checkpoint()
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("_b")), "b"))
    shared_ = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - shared_
    return both.select("a", "b", "sure", (100 * shared_ >= percent * union).alias("linked")).checkpoint()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, part: int = 2_048,
                      bucket_bytes: int = 32 << 20, common: int = 1 << 19) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of each document.

    Needs ``doc_id`` and ``text``. A text of fewer than ``size`` words is one shingle; null texts and texts
    without words have none and are linked with nothing. Rows that repeat are rows of the result
    each. A null doc_id can't name a component, but its text still links others. ``common`` is how many frequent shingles
    are remembered to order them last; it changes the time taken, never the result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    found = _stored(_profiles(docs, size))
    profiles = found.where("not shingle")
    frequent = (found.where("shingle").groupBy("doc_id").agg(F.sum("n").alias("n")).where("n >= 8")
                .orderBy(F.desc("n"), "doc_id").limit(common).toPandas()["doc_id"].to_numpy(np.int64))
    shared = spark.sparkContext.broadcast(np.sort(frequent).view(np.uint64))
    classes = profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))

    buckets = max(1, -(-total // bucket_bytes))
    met = _stored(_groups(_stored(packed.merged(
        _keys(docs, size, percent, shared, buckets), buckets, _KEYS, _meetings(percent),
        "key long, node long, met long, other long, need long"))))
    best = met.groupBy("node").agg(F.max(F.struct("met", "key"))["key"].alias("best"))
    ranked = met.join(best, "node")
    # Found by an aggregate, which tasks combine beforehand: a key may be shared by a large part of all sets.
    needed = (ranked.groupBy("key").agg(F.min("best").alias("_least"), F.max("best").alias("_most"))
              .where("_least <> _most or _least = key").select("key"))
    groups = ranked.join(needed, "key", "left_semi")
    parts = F.ceil(F.col("met") / part).cast("int")
    groups = _stored(
        groups.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")}))

    found_in = _candidates(_signed(groups.withColumn("root", F.col("node")), profiles), percent, spare=True).checkpoint()
    pairs = found_in.groupBy("a", "b").agg(F.max("sure").alias("sure"))
    links = _linked(docs, pairs, classes, size, percent)
    tree = connected_components(links.where("linked"))
    wrong = links.where("sure and not linked").select("a", "b")
    again = found_in.where("sure").join(wrong, ["a", "b"], "left_semi").select(_GROUP).distinct().checkpoint()
    if again.limit(1).count():
        rooted = (groups.join(again, _GROUP, "left_semi").join(tree, "node", "left")
                  .withColumn("root", F.coalesce("root", "node")))
        rest = _candidates(_signed(rooted, profiles), percent, spare=False).select("a", "b", "sure").distinct()
        rest = rest.join(links.select("a", "b"), ["a", "b"], "left_anti")
        more = _linked(docs, rest.checkpoint(), classes, size, percent)
        tree = connected_components(links.unionByName(more).where("linked"))
    # Roots are hashes; a component is named by its smallest doc_id.
    named = classes.select("node", "first").join(tree, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (profiles.join(named.join(names, "root").select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
