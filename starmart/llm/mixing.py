"""Mix sources to target weights by balanced sampling with the cube method.

Every source has a target in words and so an expected number of copies for each
of its documents, say 1.3: one copy for all and one more with probability 0.3.
The cube method settles these fractions so that a source's words and documents
both come out as expected.

Documents that weigh much more than the others of their source are drawn first, as
nothing would be left at the end to balance them. After each, the others' expected copies are set
anew so that the source still meets its target. If only one choice lets them meet it, that one is
taken: a document longer than its source's target stays out if the others can fill it.

In the flight, the method moves three undecided documents'
probabilities along the direction that changes neither total, until one
of them is 0 or 1. Blocks of a source fly by themselves; the two or
three documents that a block leaves undecided fly again together. The few
left at the end land: words stay balanced while two are left, and the last is drawn. It is often one of the
largest in the flight, so a source misses its target by up to about that one's words.

Choices depend on ids, texts and ``seed`` alone. Rows alike in id, source
and text are one unit, taken or left together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir, ship_code

_EDGE = 1e-9


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but blanks and the controls tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Words to take of each source: ``share`` of all, dealt by weight, at most ``most`` times a source's own.

    What a source can't take is dealt among the others by weight, again until all fit.
    """
    left, open_, found = share * sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return found | {s: unit * weights[s] for s in open_}
        found |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return found


def _move(p: list, u: list, rng) -> list:
    """Move p along u or against it to the cube's wall, with odds that keep p's expectation."""
    ahead = min(((1 - a) if d > 0 else a) / abs(d) for a, d in zip(p, u) if d)
    back = min((a if d > 0 else (1 - a)) / abs(d) for a, d in zip(p, u) if d)
    step = ahead if rng.random() * (ahead + back) < back else -back
    return [a + step * d for a, d in zip(p, u)]


def fly(p: np.ndarray, size: np.ndarray, rng, land: bool) -> np.ndarray:
    """Settle probabilities to 0 or 1 in the order given, keeping their sum and that of p * size.

    At most two stay between 0 and 1; with ``land``, none.
    """
    out, waiting, held = p.astype(float), iter(range(len(p))), []
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            if _EDGE < out[i] < 1 - _EDGE:
                held.append(i)
        if len(held) < 3 and not (land and held):
            break
        s = [float(size[i]) for i in held]
        if len(held) == 3:
            u = [s[1] - s[2], s[2] - s[0], s[0] - s[1]]
            u = u if any(u) else [1, -1, 0]
        elif len(held) == 2:
            u = [s[1], -s[0]] if any(s) else [1, -1]
        else:
            u = [1]
        scale = max(map(abs, u))
        for i, q in zip(held, _move([out[i] for i in held], [d / scale for d in u], rng)):
            out[i] = 0.0 if q < _EDGE else 1.0 if q > 1 - _EDGE else q
        held = [i for i in held if 0 < out[i] < 1]
    return np.where(out < _EDGE, 0.0, np.where(out > 1 - _EDGE, 1.0, out))


def draw_heavy(size: np.ndarray, units: int, words: int, target: float, cap: int, rng) -> np.ndarray:
    """Copies of the leading units that have over twice the mean words of those after them; the others get NaN.

    ``size`` holds a source's largest units in falling order, ``units`` and ``words`` count all of the source.
    """
    out, left = np.full(len(size), np.nan), target
    for i, s in enumerate(map(float, size)):
        rest = words - s
        if s * (units - 1) <= 2 * rest:
            break
        low, more = divmod(left / words, 1)
        fit = [c for c in (low, low + 1) if 0 <= left - c * s <= cap * rest]
        out[i] = fit[0] if len(fit) == 1 else low + (rng.random() < more)
        left = min(max(left - out[i] * s, 0.0), cap * rest)
        units, words = units - 1, rest
    return out


def _heavy(seed: int, cap: int):
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_words", "doc_id", "_text"], ascending=[False, True, True])
        own = rows.iloc[0]
        copies = draw_heavy(rows["_words"].to_numpy(), int(own["_units"]), int(own["source_size"]), own["target"], cap,
                            np.random.default_rng([seed, *map(int, key)]))
        return rows.assign(_copies=copies)[["_no", "doc_id", "_text", "_words", "_copies"]]
    return settle


def _flight(seed: int, round_: int, land: bool):
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_words", "doc_id", "_text"], ascending=[False, True, True])
        rng = np.random.default_rng([seed, round_, *map(int, key)])
        return rows.assign(_p=fly(rows["_p"].to_numpy(), rows["_words"].to_numpy(), rng, land))
    return settle


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 11, block: int = 8192) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (words) and ``copies``, 0 or more.

    Sources take ``weights`` in turn, by code point, null last. Columns of these names are replaced.
    Documents without words carry no weight; an empty table gives an empty result.
    The sources, a row each, are gathered to set the targets.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_code(spark)
    docs = docs.drop("size", "source_size", "target", "copies")
    keyed = docs.withColumns({"size": word_count(), "_text": F.xxhash64("text")})
    units = (keyed.groupBy("source", "doc_id", "_text", "size").agg(F.count(F.lit(1)).alias("_rows")).checkpoint())
    sums = units.groupBy("source").agg(F.sum(F.col("size") * F.col("_rows")).alias("words"),
                                       F.count(F.lit(1)).alias("units"),
                                       F.count_if(F.col("size") > 0).alias("filled")).collect()
    order = sorted((r["source"] for r in sums), key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    sizes = {r["source"]: r["words"] for r in sums}
    target = targets(sizes, weight, share, most) if sums else {}
    count = {r["source"]: r["units"] for r in sums}
    filled = {r["source"]: r["filled"] for r in sums}
    plan = spark.createDataFrame(
        [(i, s, sizes[s], float(target[s]), filled[s], -(-count[s] // block)) for i, s in enumerate(order)],
        "_no int, _source string, source_size long, target double, _units long, _blocks int")
    sized = units.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_words", F.col("size") * F.col("_rows"))
    # Units of up to 0.5 % of the target balance well enough in flight. Fewer than ``block`` of a source can be heavy.
    heavy = F.col("_words") > F.greatest(F.col("target") / 200, F.col("source_size") / block)
    cap, keys = math.ceil(most), ["_no", "doc_id", "_text", "_words"]
    drawn = (sized.where(heavy).groupBy("_no").applyInPandas(
        _heavy(seed, cap), sized.select(*keys, F.lit(None).cast("double").alias("_copies")).schema).checkpoint())
    taken = {r["_no"]: (r["words"], r["taken"]) for r in drawn.where("_copies is not null").groupBy("_no").agg(
        F.sum("_words").alias("words"), F.sum(F.col("_words") * F.col("_copies")).alias("taken")).collect()}
    expected = []
    for i, s in enumerate(order):
        words, copies = taken.get(i, (0, 0.0))
        rest = sizes[s] - words
        expected.append((i, min(max((target[s] - copies) / rest, 0.0), float(cap)) if rest else 0.0))
    others = spark.createDataFrame(expected, "_no int, _expected double")
    open_ = (sized.where(~heavy).select(*keys).unionByName(drawn.where("_copies is null").select(*keys))
             .join(F.broadcast(others), "_no").join(F.broadcast(plan.select("_no", "_blocks")), "_no")
             .select(*keys, "_blocks", F.floor("_expected").cast("double").alias("_base"),
                     (F.col("_expected") - F.floor("_expected")).alias("_p")))
    settled, blocks, round_ = [], max([-(-n // block) for n in count.values()], default=1), 0
    while True:
        last = blocks <= 1
        part = F.pmod(F.xxhash64("doc_id", "_text", F.lit(round_)), F.greatest("_blocks", F.lit(1)))
        flown = (open_.groupBy("_no", part.cast("int").alias("_block")).applyInPandas(_flight(seed, round_, last), open_.schema)
                 .checkpoint())
        settled.append(flown.where("_p = 0 or _p = 1"))
        if last:
            break
        # Two at most are left of each block.
        blocks, round_ = -(-2 * blocks // block), round_ + 1
        open_ = flown.where("_p > 0 and _p < 1").withColumn(
            "_blocks", F.ceil(2 * F.col("_blocks") / block).cast("int"))
    chosen = drawn.where("_copies is not null").drop("_words")
    for more in settled:
        chosen = chosen.unionByName(more.select("_no", "doc_id", "_text", (F.col("_base") + F.col("_p")).alias("_copies")))
    chosen = chosen.select(F.col("_no").alias("_n"), F.col("doc_id").alias("_id"), F.col("_text").alias("_t"), "_copies")
    placed = keyed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    joined = placed.join(chosen, (F.col("_no") == F.col("_n")) & F.col("doc_id").eqNullSafe(F.col("_id"))
                         & (F.col("_text") == F.col("_t")))
    return joined.select(*docs.columns, "size", "source_size", "target",
                         F.col("_copies").cast("int").alias("copies"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say; rows of no copies go."""
    names = [c for c in mixed.columns if c not in ("size", "source_size", "target", "copies")]
    return mixed.where("copies > 0").select(*names, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
                                            ).select(*names)
