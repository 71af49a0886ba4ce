"""Toxicity scores: logistic regression on hashed word n-grams, trained with FTRL-proximal.

Features are the words of a text, its pairs of neighbouring words and its
skip-grams (words two apart), each present or absent, hashed into 2**bits
weights. Every coordinate has its own learning rate, and the L1 penalty keeps
most weights at exactly zero, so the model is a short list of indices and weights.
Features of fewer than ``min_rows`` training rows are left out: they would only
remember single texts.

Null and empty texts have no features and get the score of the bias alone. Words are compared
without case and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import text as T
from starmart.llm import training


def _grams(piece: pa.RecordBatch, bits: int):
    """Text and weight index of every word, pair and skip-gram, repeats included."""
    found = T.words(piece.column("text"), T.NON_LETTERS)
    text = T.owners(found.first)
    h = found.hashes
    shift = np.uint64(64 - bits)
    pair = text[1:] == text[:-1]
    skip = text[2:] == text[:-2]
    grams = np.concatenate([
        h >> shift,
        T.mix(h[:-1] * np.uint64(3) + h[1:])[pair] >> shift,
        T.mix(h[:-2] * np.uint64(5) + h[2:] + np.uint64(1))[skip] >> shift])
    return np.concatenate([text, text[1:][pair], text[2:][skip]]), grams.astype(np.int64)


def _features(bits: int):
    def features(piece):
        text, index = _grams(piece, bits)
        both = np.unique((text << bits) | index)
        first = np.searchsorted(both >> bits, np.arange(piece.num_rows + 1))
        index = both & ((1 << bits) - 1)
        return first, index, np.ones(len(index))
    return features


@dataclass
class Weights:
    """The non-zero weights; everything else is zero."""

    bits: int
    bias: float
    index: np.ndarray
    weight: np.ndarray


def _ftrl(rows, labels, bits: int, min_rows: int, alpha: float, beta: float, l1: float, l2: float,
          epochs: int) -> Weights:
    seen = np.zeros(1 << bits, np.int32)
    for i, _ in rows:
        seen[i] += 1
    rows = [i[seen[i] >= min_rows] for i, _ in rows]
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    bias_z = bias_n = 0.0

    def weights(z, n, l1):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for i, y in zip(rows, labels):
            own_z, own_n = z[i], n[i]
            w, b = weights(own_z, own_n, l1), weights(bias_z, bias_n, 0.0)
            g = training.sigmoid(w.sum() + b) - y
            z[i] = own_z + g - (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / alpha * w
            n[i] = own_n + g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * b
            bias_n += g * g
    w = weights(z, n, l1)
    kept = np.flatnonzero(w)
    return Weights(bits, float(weights(bias_z, bias_n, 0.0)), kept, w[kept])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 10_000,
                 bits: int = 20, min_rows: int = 5, alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0,
                 l2: float = 0.001, epochs: int = 3) -> Weights:
    """Learn from at most ``max_rows`` rows of ``labels`` (doc_id, label) and their texts in ``docs``.

    Without any labelled row every text scores 0.5.
    """
    model = training.fit(docs.select("doc_id", "text"), labels, label, _features(bits),
                         lambda rows, y: _ftrl(rows, y, bits, min_rows, alpha, beta, l1, l2, epochs), max_rows)
    return model or Weights(bits, 0.0, np.zeros(0, int), np.zeros(0))


def score_toxicity(docs: DataFrame, model: Weights, name: str = "score") -> DataFrame:
    """All columns of ``docs`` and ``name``, the probability that a text is toxic."""
    # At most 2**bits weights, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(model)
    dense: list = []

    def scores(piece):
        m = shared.value
        if not dense:
            dense.append(np.zeros(1 << m.bits, np.float32))
            dense[0][m.index] = m.weight
        text, index = _grams(piece, m.bits)
        kept = np.flatnonzero(dense[0][index])
        both = np.unique((text[kept] << m.bits) | index[kept])
        total = np.bincount(both >> m.bits, dense[0][both & ((1 << m.bits) - 1)], piece.num_rows)
        return training.sigmoid(total + m.bias)

    return training.score(docs, scores, name)
