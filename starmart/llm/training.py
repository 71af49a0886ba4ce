"""Fit a model on a bounded sample of labelled documents and score every document with it.

The sample is the labelled rows with the smallest hash of their id, at most
``max_rows`` of them, so it is the same on every run. Features are computed where
the documents lie; one task then fits the model on the sample's features. What
comes back is the model's parameters, whose size the model bounds.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import text as T
from starmart.session import ship_code

# Gives, for a batch of rows: where each row's features begin, their indices and their values.
Features = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``; null ids have none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def sample_ids(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids (doc_id, label), one row for each id."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(label).cast("double")).alias("_label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def fit(docs: DataFrame, labels: DataFrame, label: str, features: Features,
        learn: Callable[[list, np.ndarray], object], max_rows: int) -> object | None:
    """The model that ``learn`` makes of the sample, or None if nothing is labelled.

    ``learn`` gets a list of (indices, values) and the labels, in a fixed order.
    """
    ship_code(docs.sparkSession)
    ids = sample_ids(labels, label, max_rows)
    # At most max_rows ids: a bounded broadcast.
    rows = docs.join(F.broadcast(ids.withColumnRenamed("doc_id", "_id")), F.col("doc_id") == F.col("_id"))

    def compute(batches):
        for piece in T.slices(batches):
            first, index, value = features(piece)
            yield pa.record_batch({
                "id": piece.column("_id"), "label": piece.column("_label"),
                "index": pa.array([index[a:b].astype(np.int32).tobytes() for a, b in zip(first, first[1:])],
                                  pa.binary()),
                "value": pa.array([value[a:b].astype(np.float32).tobytes() for a, b in zip(first, first[1:])],
                                  pa.binary())})

    def learn_all(batches):
        found = {}
        for batch in batches:
            for i, y, index, value in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                found[i, index] = (y, np.frombuffer(index, np.int32), np.frombuffer(value, np.float32))
        order = sorted(found, key=lambda k: (int(T.mix(np.array([k[0]]).astype(np.uint64))[0]), k[1]))
        if order:
            model = learn([found[k][1:] for k in order], np.array([found[k][0] for k in order]))
            yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    made = (rows.mapInArrow(compute, "id long, label double, index binary, value binary")
            .repartition(1).mapInArrow(learn_all, "model binary").collect())
    return pickle.loads(made[0][0]) if made else None


def score(docs: DataFrame, scores: Callable[[pa.RecordBatch], np.ndarray], name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, computed from whole texts; a column of that name is replaced."""
    ship_code(docs.sparkSession)
    docs = docs.drop(name)
    schema = docs.select("*", F.lit(0.0).alias(name)).schema

    def compute(batches):
        for piece in T.slices(batches):
            found = pa.array(np.asarray(scores(piece), np.float64))
            yield pa.RecordBatch.from_arrays([*piece.columns, found], names=[*piece.schema.names, name])

    return docs.mapInArrow(compute, schema)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
