"""Find benchmark items inside documents by greedy string tiling.

An item's passages may stand in a document in another order, so coverage is
counted over tiles: the longest run of words that both share and no tile has
taken yet becomes a tile, again and again, until no run of ``min_match`` words
is left. The longest run is found by bisection, testing a length with running
Karp-Rabin hashes of all free windows. An item is leaked if tiles cover at
least ``coverage`` of its words.

Documents meet items through shared seeds: windows of ``min_match`` words,
looked up in a table of the items' windows. Tiles lie within seeds, so nothing
else of a document is compared. The items are broadcast in blocks of bounded
size, each block against all documents.

Words are compared without case and punctuation. Items of fewer words than
``min_match`` have no seeds: they are found where a document holds all their words in one
run, looked up by the run's hash. Null texts and texts without words match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as T
from starmart.session import ship_code

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


class _Rolling:
    """Hashes of all windows of any length over one sequence of words."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.sums = np.concatenate([np.zeros(1, np.uint64),
                                    np.cumsum(words * T.powers(np.uint64(_BASE), n), dtype=np.uint64)])
        self.back = T.powers(np.uint64(_BACK), n)

    def free(self, length: int, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the windows of which no word is taken."""
        used = np.concatenate([[0], np.cumsum(taken)])
        at = np.flatnonzero(used[length:] == used[:-length])
        return at, (self.sums[at + length] - self.sums[at]) * self.back[at]


def tiles(item: np.ndarray, document: np.ndarray, min_match: int,
          breaks: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Tiles as (place in the item, place in the document, length), longest first.

    Both are arrays of word hashes. No tile crosses a place where ``breaks`` is true.
    """
    a, b = _Rolling(item), _Rolling(document)
    taken_a = np.zeros(len(item), bool)
    taken_b = np.zeros(len(document), bool) if breaks is None else breaks.copy()
    found, most = [], min(len(item), len(document))

    def common(length):
        at_a, hash_a = a.free(length, taken_a)
        at_b, hash_b = b.free(length, taken_b)
        both = np.isin(hash_a, hash_b)
        return at_a[both], hash_a[both], at_b, hash_b

    while most >= min_match:
        low, high = min_match - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < min_match:
            break
        most = low
        at_a, hash_a, at_b, hash_b = common(most)
        order = np.argsort(hash_b, kind="stable")
        for i, h in zip(at_a, hash_a):
            if taken_a[i:i + most].any():
                continue
            k = np.searchsorted(hash_b, h, sorter=order)
            while k < len(order) and hash_b[order[k]] == h:
                j = at_b[order[k]]
                if not taken_b[j:j + most].any():
                    found.append((int(i), int(j), most))
                    taken_a[i:i + most] = taken_b[j:j + most] = True
                    break
                k += 1
    return found


@dataclass
class Items:
    """A block of benchmark items and the table of their seeds."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    # By number of words, the hashes and ids of items too short for seeds, in order of hash.
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _index(rows: list, min_match: int) -> Items:
    found = T.words(pa.array([r[1] for r in rows], pa.string()), T.NON_LETTERS)
    ids, words, runs = [], [], {}
    for i, (item_id, _) in enumerate(rows):
        own = found.hashes[found.first[i]:found.first[i + 1]]
        if len(own) >= min_match:
            ids.append(item_id)
            words.append(own)
        elif len(own):
            runs.setdefault(len(own), []).append((int(T.windows(own, len(own))[0]), item_id))
    short = {n: (np.array([h for h, _ in sorted(own)], np.uint64), np.array([i for _, i in sorted(own)]))
             for n, own in runs.items()}
    seeds = [T.windows(w, min_match) for w in words]
    flat = np.concatenate([*seeds, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
    place = np.concatenate([*(np.arange(len(s)) for s in seeds), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(flat, kind="stable")
    return Items(ids, words, flat[order], owner[order], place[order], short)


def _short_leaks(found: T.Words, text: np.ndarray, items: Items):
    """The first place of each short item in each text."""
    for n, (hashes, ids) in items.short.items():
        runs = T.windows(found.hashes, n)
        at = np.flatnonzero(np.isin(runs, hashes))
        at = at[text[at] == text[at + n - 1]]
        seen = set()
        for place in at:
            for k in range(np.searchsorted(hashes, runs[place]), np.searchsorted(hashes, runs[place], side="right")):
                if (text[place], k) not in seen:
                    seen.add((text[place], k))
                    yield text[place], ids[k], n, n, [
                        {"item_word": 0, "document_word": int(place - found.first[text[place]]), "words": n}]


def _leaks(piece: pa.RecordBatch, items: Items, sieve: np.ndarray, min_match: int, coverage: float):
    found = T.words(piece.column("text"), T.NON_LETTERS)
    text = T.owners(found.first)
    yield from _short_leaks(found, text, items)
    if not len(items.seeds):
        return
    seeds = T.windows(found.hashes, min_match)
    at = np.flatnonzero(sieve[seeds >> np.uint64(44)])
    at = at[text[at] == text[at + min_match - 1]]
    low, high = np.searchsorted(items.seeds, seeds[at]), np.searchsorted(items.seeds, seeds[at], side="right")
    hits = high - low
    at = np.repeat(at, hits)
    entry = np.arange(len(at)) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
    owner, place = items.owner[entry], items.place[entry]
    order = np.lexsort((at, owner, text[at]))
    at, owner, place = at[order], owner[order], place[order]
    cuts = np.flatnonzero(np.diff(text[at]) | np.diff(owner)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(at)]):
        if low == high:
            continue
        item = items.words[owner[low]]
        reached = np.zeros(len(item) + 1, int)
        np.add.at(reached, np.unique(place[low:high]), 1)
        np.add.at(reached, np.unique(place[low:high]) + min_match, -1) if min_match < len(item) else None
        if (np.cumsum(reached)[:-1] > 0).sum() < coverage * len(item):
            continue
        # Only words within seeds can be in tiles; a gap between them becomes a break.
        own = np.unique(at[low:high])
        kept = np.unique((own[:, None] + np.arange(min_match)).ravel())
        gap = np.flatnonzero(np.diff(kept) > 1) + 1
        words = np.insert(found.hashes[kept], gap, np.uint64(0))
        places = np.insert(kept, gap, -1)
        parts = tiles(item, words, min_match, places < 0)
        matched = sum(p[2] for p in parts)
        if matched >= coverage * len(item):
            i = text[at[low]]
            yield i, items.ids[owner[low]], matched, len(item), [
                {"item_word": a, "document_word": int(places[b] - found.first[i]), "words": n} for a, b, n in parts]


SCHEMA = ("doc_id long, item_id long, matched_words int, item_words int, coverage double, "
          "tiles array<struct<item_word:int,document_word:int,words:int>>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.5,
               block_bytes: int = 16 << 20) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id, text) that it holds.

    An empty benchmark or table of documents gives no rows. Repeated documents are reported each.
    """
    spark = docs.sparkSession
    ship_code(spark)
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    out = None
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        # A block holds about block_bytes of text; larger benchmarks have more blocks.
        shared = spark.sparkContext.broadcast(_index([tuple(r) for r in own.collect()], min_match))

        def compute(batches, shared=shared):
            items = shared.value
            sieve = np.zeros(1 << 20, bool)
            sieve[items.seeds >> np.uint64(44)] = True
            names = pa.struct([("item_word", pa.int32()), ("document_word", pa.int32()), ("words", pa.int32())])
            for piece in T.slices(batches):
                rows = list(_leaks(piece, items, sieve, min_match, coverage))
                if rows:
                    text, item, matched, size, parts = zip(*rows)
                    yield pa.record_batch({
                        "doc_id": piece.column("doc_id").take(pa.array(text, pa.int64())),
                        "item_id": pa.array(item, pa.int64()), "matched_words": pa.array(matched, pa.int32()),
                        "item_words": pa.array(size, pa.int32()),
                        "coverage": pa.array(np.array(matched) / np.array(size)),
                        "tiles": pa.array(parts, pa.list_(names))})

        leaks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, SCHEMA)
        out = leaks if out is None else out.unionByName(leaks)
    return out
