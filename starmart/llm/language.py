"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its hashed letter n-grams (one to
four bytes of its lower-cased letters, words set apart by one blank). Each
language has several centroids, found by clustering its training vectors, so a
language written in several manners is not averaged into one. A text gets the
language of the centroid with the greatest cosine.

A text that is null or has no letter is ``und`` with score 0. ``reject_below`` turns away
texts whose greatest cosine is smaller: their ``rejected`` is true and the
nearest language still stands beside it.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import text as T
from starmart.session import ship_code

UNKNOWN = "und"
_BLANK = 32
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else _BLANK for b in range(256)],
                 np.uint8)


@dataclass
class Centroids:
    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray


def _counts(column: pa.Array, bits: int) -> np.ndarray:
    """Square roots of n-gram counts, one row for each text."""
    data, offsets = T.text_bytes(column)
    text = T.owners(offsets)
    folded = _FOLD[data]
    # Runs of blanks shrink to one.
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != _BLANK) | (folded[:-1] != _BLANK) | (text[1:] != text[:-1])
    folded, text = folded[keep].astype(np.uint64), text[keep]
    out = np.zeros(len(column) << bits)
    gram = np.zeros(len(folded), np.uint64)
    for size in range(1, 5):
        gram = gram[:len(folded) - size + 1] * np.uint64(256) + folded[size - 1:] if size > 1 else folded
        if not len(gram):
            break
        own = text[size - 1:] == text[:len(gram)]
        index = ((gram + np.uint64(size << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
        out += np.bincount((text[:len(gram)][own] << bits) | index[own].astype(np.int64), minlength=len(out))
    return np.sqrt(out).reshape(len(column), 1 << bits).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of unit vectors under cosine; the first is their mean, each next the vector worst served."""
    centroids = _unit(vectors.mean(0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        worst = np.argmin((vectors @ centroids.T).max(1))
        centroids = np.vstack([centroids, vectors[worst]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, 1)
        centroids = _unit(np.stack([vectors[nearest == i].mean(0) if (nearest == i).any() else centroids[i]
                                    for i in range(len(centroids))]))
    return centroids


def fit_languages(docs: DataFrame, max_rows: int = 1_000, clusters: int = 4, bits: int = 11) -> Centroids:
    """Learn from ``text`` and ``lang`` of at most ``max_rows`` documents of each language.

    Rows without text, letters or language teach nothing.
    """
    ship_code(docs.sparkSession)
    named = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    # Ids with the smallest hashes are taken. Of a frequent language only those below a bound are ranked, which
    # about four times max_rows are. One row for each language, as in the model.
    share = F.least(F.lit(1.0), 4.0 * max_rows / F.count(F.lit(1)))
    bounds = named.groupBy(F.col("lang").alias("_lang")).agg(
        F.when(share == 1, (1 << 63) - 1).otherwise((share * 2.0 ** 64 - 2.0 ** 63).cast("long")).alias("_bound"))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (named.join(F.broadcast(bounds), F.col("lang") == F.col("_lang")).where(F.xxhash64("doc_id") <= F.col("_bound"))
           .withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= max_rows)
           .select(F.col("doc_id").alias("_id")).distinct())
    rows = docs.select("doc_id", "text", "lang").join(
        F.broadcast(ids), F.col("doc_id") == F.col("_id")).where("lang is not null and text is not null")

    def compute(batches):
        for piece in T.slices(batches):
            counts = _counts(piece.column("text"), bits)
            yield pa.record_batch({"lang": piece.column("lang"), "doc_id": piece.column("doc_id"), "counts": pa.array(
                [row.astype(np.float16).tobytes() for row in counts], pa.binary())})

    def learn(batches):
        found = sorted((lang, doc_id, counts) for b in batches
                       for lang, doc_id, counts in zip(*(b.column(c).to_pylist() for c in b.schema.names)))
        if not found:
            return
        counts = np.stack([np.frombuffer(c, np.float16) for *_, c in found]).astype(np.float32)
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
        vectors, names = _unit(counts * idf), np.array([lang for lang, *_ in found])
        languages = sorted(set(names.tolist()))
        own = [_cluster(vectors[names == lang], clusters) for lang in languages]
        model = Centroids(languages, np.repeat(np.arange(len(own)), [len(c) for c in own]), np.concatenate(own), idf)
        yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    made = (rows.mapInArrow(compute, "lang string, doc_id long, counts binary")
            .repartition(1).mapInArrow(learn, "model binary").collect())
    return pickle.loads(made[0][0]) if made else Centroids([], np.zeros(0, int), np.zeros((0, 1 << bits)),
                                                           np.ones(1 << bits))


def identify_languages(docs: DataFrame, model: Centroids, reject_below: float = 0.0) -> DataFrame:
    """All columns of ``docs``, and ``lang_pred``, ``score`` (the cosine) and ``rejected``.

    Columns of these names are replaced.
    """
    ship_code(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "rejected")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(True).alias("rejected")).schema
    # A few centroids for each language: bounded by the number of languages.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches):
        m = shared.value
        bits = int(len(m.idf)).bit_length() - 1
        for piece in T.slices(batches):
            column = piece.column("text")
            data, offsets = T.text_bytes(column)
            ascii_letter = (_FOLD[data] != _BLANK) & (data < 128)
            letters = np.diff(np.concatenate([[0], np.cumsum(ascii_letter)])[offsets]) > 0
            for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
                letters[i] = any(c.isalpha() for c in column[i].as_py())
            if m.languages:
                cosine = _unit(_counts(column, bits) * m.idf) @ m.centroids.T
                best = np.argmax(cosine, 1)
                score = np.where(letters, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0.0)
                names = [m.languages[m.owner[b]] if ok else UNKNOWN for b, ok in zip(best, letters)]
            else:
                score, names = np.zeros(len(letters)), [UNKNOWN] * len(letters)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names, pa.string()), pa.array(score.astype(np.float64)),
                 pa.array(score < reject_below)], names=[*piece.schema.names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(compute, schema)
