"""Quality scores: a factorisation machine on hashed words, structure statistics and metadata.

score(x) = sigmoid(w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j). The pairwise sum
is computed in time linear in the number of features by the identity
sum_{i<j} <v_i, v_j> x_i x_j = ((sum_i v_i x_i)^2 - sum_i (v_i x_i)^2) / 2, summed over the factors.

Features: every distinct word with its share of the text; and one indicator for
each statistic's value on a logarithmic scale: shares of symbols, bars, exclamation
marks, capitals, digits and line ends, share of words that repeat the word before,
share of distinct words, word length, text length and the document's ``n_chars``
(null or absent: an own indicator). Null and empty texts have statistics only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import text as T
from starmart.llm import training

_LEVELS = 16


def _byte_set(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_KINDS = [_byte_set(c) for c in ("#$%&*+<=>@^_~\\/", "|", "!", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                 "\n", "{}[]()", ".,;:?")]


def _statistics(piece: pa.RecordBatch, found: T.Words, distinct: np.ndarray) -> np.ndarray:
    """One row for each text, one level from 0 to 15 for each statistic."""
    data, offsets = T.text_bytes(piece.column("text"))
    size, count = np.diff(offsets), found.counts

    def total(flags):  # of a flag for each byte or word, by text
        return np.concatenate([[0], np.cumsum(flags)])

    shares = [np.diff(total(kind[data])[offsets]) / np.maximum(size, 1) for kind in _KINDS]
    again = np.zeros(len(found.hashes), bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    shares.append(np.diff(total(again)[found.first]) / np.maximum(count, 1))
    shares.append(distinct / np.maximum(count, 1))
    levels = [np.log2(1 + 1000 * s) for s in shares]
    levels.append(np.log2(1 + np.diff(total(found.end - found.begin)[found.first]) / np.maximum(count, 1)) * 2)
    levels.append(np.log2(1 + size) * 0.6)
    if "n_chars" in piece.schema.names:
        n = piece.column("n_chars").cast(pa.float64()).fill_null(-1.0).to_numpy(zero_copy_only=False)
        levels.append(np.where(n < 0, 15, np.log2(1 + np.maximum(n, 0)) * 0.6))
    return np.clip(np.stack(levels, 1), 0, _LEVELS - 1).astype(np.int64)


def _features(bits: int):
    def features(piece):
        found = T.words(piece.column("text"))
        words = (found.hashes >> np.uint64(64 - bits)).astype(np.int64)
        both, times = np.unique((T.owners(found.first) << bits) | words, return_counts=True)
        text = both >> bits
        share = times / np.maximum(found.counts, 1)[text]
        levels = _statistics(piece, found, np.bincount(text, minlength=piece.num_rows))
        own = (1 << bits) + np.arange(levels.shape[1]) * _LEVELS + levels
        text = np.concatenate([text, np.repeat(np.arange(piece.num_rows), levels.shape[1])])
        order = np.argsort(text, kind="stable")
        index = np.concatenate([both & ((1 << bits) - 1), own.ravel()])[order]
        value = np.concatenate([share, np.ones(own.size)])[order]
        return np.searchsorted(text[order], np.arange(piece.num_rows + 1)), index, value
    return features


@dataclass
class Machine:
    bits: int
    bias: float
    weight: np.ndarray
    factors: np.ndarray


def _learn(rows, labels, bits: int, rank: int, rate: float, decay: float, epochs: int) -> Machine:
    """Stochastic gradient steps, each coordinate's scaled by its past gradients."""
    n = (1 << bits) + 16 * _LEVELS
    w, v = np.zeros(n), np.random.default_rng(7).normal(0, 0.05, (n, rank))
    past_w, past_v, bias, past_b = np.full(n, 1e-4), np.full((n, rank), 1e-4), 0.0, 1e-4
    for _ in range(epochs):
        for (i, x), y in zip(rows, labels):
            own = v[i]
            summed = x @ own
            raw = bias + w[i] @ x + 0.5 * (summed @ summed - ((own * x[:, None]) ** 2).sum())
            g = training.sigmoid(raw) - y
            g_w = g * x + decay * w[i]
            g_v = g * x[:, None] * (summed - own * x[:, None]) + decay * own
            past_w[i] += g_w * g_w
            past_v[i] += g_v * g_v
            past_b += g * g
            w[i] -= rate * g_w / np.sqrt(past_w[i])
            v[i] = own - rate * g_v / np.sqrt(past_v[i])
            bias -= rate * g / np.sqrt(past_b)
    return Machine(bits, bias, w.astype(np.float32), v.astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 6_000,
                bits: int = 16, rank: int = 4, rate: float = 0.05, decay: float = 1e-4,
                epochs: int = 3) -> Machine:
    """Learn from at most ``max_rows`` rows of ``labels`` (doc_id, label) and their documents.

    Without any labelled row every text scores 0.5.
    """
    columns = ["doc_id", "text", *(["n_chars"] if "n_chars" in docs.columns else [])]
    model = training.fit(docs.select(columns), labels, label, _features(bits),
                         lambda rows, y: _learn(rows, y, bits, rank, rate, decay, epochs), max_rows)
    n = (1 << bits) + 16 * _LEVELS
    return model or Machine(bits, 0.0, np.zeros(n, np.float32), np.zeros((n, rank), np.float32))


def score_quality(docs: DataFrame, model: Machine, name: str = "score") -> DataFrame:
    """All columns of ``docs`` and ``name``, the probability that a text is of good quality."""
    # 2**bits rows of rank + 1 numbers, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(piece):
        m = shared.value
        first, index, value = _features(m.bits)(piece)
        # Every text has its statistics, so no range is empty and reduceat is safe.
        parts = m.factors[index] * value[:, None].astype(np.float32)
        summed = np.add.reduceat(parts, first[:-1], axis=0)
        squares = np.add.reduceat((parts ** 2).sum(1), first[:-1])
        linear = np.add.reduceat(m.weight[index] * value, first[:-1])
        return training.sigmoid(m.bias + linear + 0.5 * ((summed ** 2).sum(1) - squares))

    return training.score(docs, scores, name)
