"""Shuffle columns of numbers as packed arrays, one row for each task and bucket.

A row holds ``bucket`` and one binary column for each array. The arrays are compressed with the first bytes of
all numbers first, then all second ones and so on, so sorted, small or repeated numbers take little room. The
receiving task works on whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _planes(a: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _numbers(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _squeeze(a: np.ndarray, repeats: bool) -> bytes:
    """The length of the list of different numbers, that list, and their places in it; or no list and the numbers.

    Hashes that repeat are listed once: their bytes are random, so they would take their full size each time.
    """
    if repeats and a.dtype == np.uint64:
        listed, places = np.unique(a, return_inverse=True)
        if 2 * len(listed) < len(a):
            head = _planes(listed)
            return len(head).to_bytes(8, "little") + head + _planes(places.astype(np.uint32))
    return bytes(8) + _planes(a)


def _expand(data: bytes, kind: type) -> np.ndarray:
    listed = int.from_bytes(data[:8], "little")
    if listed:
        return _numbers(data[8:8 + listed], kind)[_numbers(data[8 + listed:], np.uint32)]
    return _numbers(data[8:], kind)


def schema(names: dict) -> str:
    return "bucket int, " + ", ".join(f"{n} binary" for n in names)


def pack(bucket: np.ndarray, arrays: dict[str, np.ndarray], repeats: bool = False) -> pa.RecordBatch:
    """Rows for the arrays' items, dealt by ``bucket``; their order is kept within a bucket.

    ``repeats`` tells that hashes occur many times, out of order.
    """
    order = np.argsort(bucket, kind="stable")
    own, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first[1:], len(order))
    columns = {n: a[order] for n, a in arrays.items()}
    return pa.record_batch({"bucket": pa.array(own, pa.int32()), **{
        n: pa.array([_squeeze(a[i:j], repeats) for i, j in zip(first, ends)], pa.binary()) for n, a in columns.items()}})


def merged(rows: DataFrame, buckets: int, types: dict, merge: Callable[[int, dict], Iterator[pa.RecordBatch]],
           out: str, totals: str | None = None) -> DataFrame:
    """Bring each bucket's arrays together and apply ``merge(bucket, arrays)``.

    ``totals`` may name a column of equally long lists of numbers, null in any rows: ``merge`` gets their sum as well
    (0 if all are null).

    The caller chooses so many buckets that one fits a task's memory.
    """
    def gather(batches):
        bucket, parts, lists = None, [], []

        def done():
            columns = zip(*parts)
            arrays = {n: np.concatenate([_expand(x, t) for x in c]) for (n, t), c in zip(types.items(), columns)}
            yield from merge(bucket, arrays, *([np.sum(lists, axis=0, dtype=np.int64)] if totals else []))

        for batch in batches:
            sums = batch.column(totals).to_pylist() if totals else [None] * len(batch)
            for total, b, *arrays in zip(sums, *(batch.column(c).to_pylist() for c in ["bucket", *types])):
                if b != bucket and parts:
                    yield from done()
                    parts, lists = [], []
                bucket = b
                parts.append(arrays)
                if total:
                    lists.append(total)
        if parts:
            yield from done()

    return rows.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(gather, out)
