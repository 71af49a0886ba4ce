"""Log-probabilities of texts under an interpolated modified Kneser-Ney model of n words.

p(w | v) = (c(vw) - D(c(vw))) / c(v) + g(v) p(w | v'), where v are the n - 1 words before w, v' is v without its first
word, and g(v) is the mass that the discounts D free for v. Below the longest runs of words, the number of different
words seen before a run takes the place of its count. Single words fall back on 1 / (words + 1), the share of any unknown
word. D has three values a level (for counts of 1, 2 and more), estimated from the counts of counts.

Spark counts the runs: every task sends its own packed by bucket, and a bucket's sorted run hashes and counts become one
file in the shared work folder. From there the next shorter runs go on to their buckets. Scoring tasks map these files
into memory, so that tasks of one machine share them and only the parts they look up are read.

Words are runs of anything but blanks, A to Z lower-cased; a text ends with one end token. Null and empty
texts are an end token alone.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import packed
from starmart.llm import text as T
from starmart.session import new_work_dir, ship_code

_START, _END = np.uint64(1), np.uint64(2)
# Of each run shorter than the longest: times it occurs, counts of its followers (all, and how many are 1, 2 and more),
# different words before it.
_STATS = {"tokens": np.uint64, "follows": np.uint64, "once": np.uint32, "twice": np.uint32, "more": np.uint32,
          "before": np.uint32}


def _runs(piece: pa.RecordBatch, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each token with the ``order`` - 1 before it, as one array for each place, and where each text's tokens begin."""
    found = T.words(piece.column("text"))
    first = found.first + np.arange(len(found.first))
    token = np.full(first[-1], _END, np.uint64)
    token[np.arange(len(found.hashes)) + T.owners(found.first)] = found.hashes
    place = np.arange(len(token)) - np.repeat(first[:-1], np.diff(first))
    run = [token]
    for back in range(1, order):
        earlier = np.full(len(token), _START, np.uint64)
        earlier[back:] = token[:-back]
        earlier[place < back] = _START
        run.insert(0, earlier)
    return run, first


def _key(run: list[np.ndarray]) -> np.ndarray:
    key = run[0]
    for word in run[1:]:
        key = T.mix(key * np.uint64(3) + word)
    return key


def _bucket(run: list[np.ndarray], side: int) -> np.ndarray:
    """A square of buckets, by the last word and those before it: neither a frequent word nor a frequent beginning fills one."""
    side = np.uint64(side)
    if len(run) == 1:
        return ((run[0] >> np.uint64(40)) % (side * side)).astype(np.int32)
    return ((_key(run[:-1]) >> np.uint64(20)) % side * side + (run[-1] >> np.uint64(20)) % side).astype(np.int32)


def _summed(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted different keys, the place of one of each, and each column's sums."""
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return ranked[first], order[first], [np.add.reduceat(c[order], first) for c in columns]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """For counts of 0, 1, 2 and more, from how many have a count of 1, 2, 3 and 4."""
    n = np.maximum(np.asarray(counts, float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k, 0.9 * k) for k in (1, 2, 3))])


def _store(folder: str, name: str, keys: np.ndarray, columns: list[np.ndarray]) -> None:
    """Write a file whole or not at all: a task that runs again finds or replaces an equal file.

    Most counts are small: each column has a byte for each key, and those of 255 and more follow in a list.
    """
    large = [np.flatnonzero(c >= 255) for c in columns]
    arrays = [np.array([len(keys), *map(len, large)], np.int64), keys]
    for places, column in zip(large, columns):
        arrays += [places.astype(np.int64), column[places].astype(np.int64)]
    arrays += [np.minimum(c, 255).astype(np.uint8) for c in columns]
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).data)
    if system.get_file_info(f"{path}/{name}").type == fs.FileType.File:
        system.delete_file(part)
    else:
        system.move(part, f"{path}/{name}")


def _map(folder: str, name: str) -> np.ndarray:
    """The file's bytes in mapped memory; from a remote store by way of a local file that has no name any more."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.NamedTemporaryFile() as local, system.open_input_stream(path) as remote:
        while block := remote.read(1 << 24):
            local.write(block)
        local.flush()
        return np.memmap(local.name, np.uint8, "r")


def _address(folder: str) -> str:
    """The folder as Arrow's file systems name it."""
    if folder.startswith(("s3a://", "s3n://")):
        return "s3" + folder[3:]
    return folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1)


@dataclass
class Model:
    """Where the files are, and the few numbers that hold for all words."""

    folder: str
    order: int
    side: int
    tokens: int
    words: int
    # For runs of each length: the discounts of counts from 0 to 3 and more.
    discounts: dict[int, np.ndarray]
    pairs: int
    freed: float


def train_model(docs: DataFrame, order: int = 3, bucket_bytes: int = 12 << 20) -> Model:
    """Count all texts of ``docs`` in runs of up to ``order`` (at least 2) words.

    A bucket gets the runs of about ``bucket_bytes`` of text.
    """
    if order < 2:
        raise ValueError("a model needs runs of two words at least")
    spark = docs.sparkSession
    ship_code(spark)
    folder = _address(new_work_dir(spark, "language-model"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    side = max(1, int(np.ceil(np.sqrt(total / bucket_bytes))))

    def types(length):
        words = {f"w{i}": np.uint64 for i in range(length)}
        return words | ({"times": np.uint32} if length == order else _STATS)

    def summed(run, columns):
        """Packed rows of the different runs, with the sums of their columns."""
        _, at, columns = _summed(_key(run), columns)
        by_first = np.argsort(run[0][at])
        run = [w[at[by_first]] for w in run]
        return packed.pack(_bucket(run, side), {n: c.astype(t) for (n, t), c in zip(
            types(len(run)).items(), [*run, *(c[by_first] for c in columns)])}, repeats=True)

    def with_sizes(rows, sizes):
        """Each bucket's totals travel with the first of its rows."""
        return rows.append_column("sizes", pa.array([sizes.tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64())))

    def count(batches):
        held, size = [], 0

        def send():
            run = [np.concatenate(c) for c in zip(*held)]
            return with_sizes(summed(run, [np.ones(len(run[0]), np.int64)]), np.zeros(6 * order + 2, np.int64))

        for piece in T.slices(batches):
            held.append(_runs(piece, order)[0])
            size += len(held[-1][0])
            if size > 1_000_000:
                yield send()
                held, size = [], 0
        if held:
            yield send()

    def store(length):
        """Keep the runs of ``length`` words and send on what they tell about the shorter ones."""
        def merge(bucket, a, totals):
            sizes = np.zeros(6 * order + 2, np.int64) + totals
            run = [a[f"w{i}"] for i in range(length)]
            keys, at, columns = _summed(_key(run), [a[n].astype(np.int64) for n in list(types(length))[length:]])
            tokens, counts = columns[0], columns[-1]
            _store(folder, f"{length}-{bucket}", keys, columns)
            sizes[6 * length - 6:6 * length] = [*((counts == k).sum() for k in (1, 2, 3, 4)), (counts > 2).sum(),
                                                (counts > 0).sum()]
            if length == 1:
                sizes[-2:] = tokens.sum(), (tokens > 0).sum()
                yield pa.record_batch({"sizes": pa.array([sizes.tolist()], pa.list_(pa.int64()))})
                return
            run, none = [w[at] for w in run], np.zeros(len(keys), np.int64)
            # All but the last word are followed by it; all but the first word have that before them.
            of_beginning = [none, counts, counts == 1, counts == 2, counts > 2, none]
            of_end = [tokens, none, none, none, none, counts > 0]
            yield with_sizes(summed([np.concatenate(w) for w in zip(run[:-1], run[1:])],
                                    [np.concatenate(c).astype(np.int64) for c in zip(of_beginning, of_end)]), sizes)
        return merge

    rows = docs.select("text").mapInArrow(count, packed.schema(types(order)) + ", sizes array<long>")
    for length in range(order, 0, -1):
        out = packed.schema(types(length - 1)) + ", sizes array<long>" if length > 1 else "sizes array<long>"
        rows = packed.merged(rows, side * side, types(length), store(length), out, totals="sizes")
    found = rows.agg(*[F.coalesce(F.sum(F.col("sizes")[i]), F.lit(0)) for i in range(6 * order + 2)]).first()
    sizes = np.array(found[:-2]).reshape(order, 6)
    discounts = {length: _discounts(sizes[length - 1][:4]) for length in range(1, order + 1)}
    pairs = int(sizes[1][5])
    freed = float(discounts[1][1:] @ sizes[0][[0, 1, 4]] / pairs) if pairs else 1.0
    return Model(folder, order, side, found[-2], found[-1], discounts, pairs, freed)


class _Files:
    """Looks runs up in the model's sorted arrays."""

    def __init__(self, model: Model):
        self.model, self.open = model, {}

    def _arrays(self, length: int, bucket: int, columns: int) -> tuple | None:
        """Keys and, for each column, the places and values of large counts and the bytes of all."""
        if (length, bucket) not in self.open:
            try:
                raw = _map(self.model.folder, f"{length}-{bucket}")
            except FileNotFoundError:
                # Nothing fell into this bucket.
                self.open[length, bucket] = None
                return None
            at = 8 * (columns + 1)
            size, *large = raw[:at].view(np.int64).tolist()

            def take(n, kind):
                nonlocal at
                at += n * np.dtype(kind).itemsize
                return raw[at - n * np.dtype(kind).itemsize:at].view(kind)

            keys = take(size, np.uint64)
            lists = [(take(n, np.int64), take(n, np.int64)) for n in large]
            self.open[length, bucket] = keys, [(*pair, take(size, np.uint8)) for pair in lists]
        return self.open[length, bucket]

    def find(self, run: list[np.ndarray]) -> np.ndarray:
        """The stored columns of each run, zeros where it is not there."""
        columns = 1 if len(run) == self.model.order else len(_STATS)
        keys, at, back = np.unique(_key(run), return_index=True, return_inverse=True)
        buckets = _bucket([w[at] for w in run], self.model.side)
        out = np.zeros((columns, len(keys)), np.int64)
        order = np.argsort(buckets, kind="stable")
        own, first = np.unique(buckets[order], return_index=True)
        for b, places in zip(own, np.split(order, first[1:])):
            if stored := self._arrays(len(run), int(b), columns):
                there, counts = stored
                at = np.minimum(np.searchsorted(there, keys[places]), len(there) - 1)
                known = there[at] == keys[places]
                places, at = places[known], at[known]
                for row, (large, values, small) in zip(out, counts):
                    value = small[at].astype(np.int64)
                    high = np.flatnonzero(value == 255)
                    value[high] = values[np.searchsorted(large, at[high])]
                    row[places] = value
        return out[:, back]


def _probabilities(files: _Files, run: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each run's last word after the others, and how often training has that word."""
    model, n = files.model, len(run[0])
    for length in range(1, model.order + 1):
        d = model.discounts[length]
        if length == model.order:
            counts = files.find(run)[0]
        else:
            # The runs that end in the last word, and those before it that the next length builds on.
            found = files.find([np.concatenate(w) for w in zip(run[-length:], run[-length - 1:-1])])
            counts = found[-1, :n]
        kept = np.maximum(counts - d[np.minimum(counts, 3)], 0)
        if length == 1:
            tokens = found[0, :n]
            p = kept / max(model.pairs, 1) + model.freed / (model.words + 1)
        else:
            follows, once, twice, more = before
            freed = np.where(follows > 0, (d[1] * once + d[2] * twice + d[3] * more) / np.maximum(follows, 1), 1.0)
            p = kept / np.maximum(follows, 1) + freed * p
        before = found[1:5, n:]
    return p, tokens


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs``, and n_tokens, n_known (tokens seen in training), base_score and score.

    ``score`` is the log10 probability of the text, end included; perplexity is 10 ** (-score / n_tokens).
    ``base_score`` is the same under single tokens with one added to each count. Columns of these names are replaced.
    """
    ship_code(docs.sparkSession)
    made = {"n_tokens": 0, "n_known": 0, "base_score": 0.0, "score": 0.0}
    docs = docs.drop(*made)
    schema = docs.select("*", *(F.lit(v).cast("double" if isinstance(v, float) else "long").alias(n)
                                for n, v in made.items())).schema

    def compute(batches):
        files = _Files(model)
        for piece in T.slices(batches, max_bytes=4 << 20):
            run, first = _runs(piece, model.order)
            p, tokens = _probabilities(files, run)
            base = np.log10((tokens + 1) / (model.tokens + model.words + 1))
            sums = [np.add.reduceat(x, first[:-1]) for x in ((tokens > 0).astype(np.int64), base, np.log10(p))]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(np.diff(first)), *map(pa.array, sums)],
                                             names=[*piece.schema.names, *made])

    return docs.mapInArrow(compute, schema)
