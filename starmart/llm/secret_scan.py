"""Find credentials in texts: by their known forms, and by how little they compress where one is expected.

Known forms are values assigned to names like ``password``, access key ids and long hexadecimal strings.
Other secrets have no form, but they are random: a compressor that already knows the text
around them and the corpus's usual identifiers still needs about a byte for each of their characters.
So each long token behind a word like ``key`` or ``credential`` is compressed together with its surroundings, by
zstandard primed with those identifiers, and again without it. If the difference is large for its length, the token is
reported, with that ratio as its novelty.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import slices
from starmart.session import ship_code

KINDS = ["assign", "access", "hex", "novel"]
# The letters of assigned names count in either case, but only ASCII ones do.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|credential|auth|bearer|signature|private", re.IGNORECASE | re.ASCII)

SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int,novelty:float>>"


def common_identifiers(docs: DataFrame, max_bytes: int = 32 << 10) -> bytes:
    """The identifiers of 8 letters and more that most often occur in all of ``docs``, rarest first.

    ``max_bytes`` bounds what the scan compares with, not what is counted.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{8,40}"), F.lit(0))).alias("word"))
    counts = found.groupBy("word").count().where("count > 1")
    most = counts.orderBy(F.desc("count"), "word").limit(max_bytes // 9).collect()
    out, size = [], 0
    for row in most:
        size += len(row["word"]) + 1
        if size > max_bytes:
            break
        out.append(row["word"])
    # Zstandard reaches the end of its dictionary with the shortest offsets.
    return " ".join(reversed(out)).encode()


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms, leftmost first within each kind; spans of different kinds may overlap."""
    found = [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


class Novelty:
    """Bytes that a token adds to its compressed surroundings, for each of its characters."""

    def __init__(self, identifiers: bytes, around: int = 200):
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primed if identifiers else None,
                                                   write_content_size=False)
        self.around = around

    def __call__(self, text: str, start: int, end: int) -> float:
        before, after = text[max(start - self.around, 0):start], text[end:end + self.around]
        size = [len(self.compressor.compress(part.encode("utf-8", "replace")))
                for part in (before + text[start:end] + after, before + after)]
        return (size[0] - size[1]) / (end - start)


def secrets_in(text: str, novelty: Novelty, least: float, reach: int = 48) -> list[tuple[str, int, int, float | None]]:
    """All spans (kind, start, end, novelty) by start, then kind.

    Candidates for novelty hold a digit and a letter, follow a sensitive word within ``reach`` characters and lie
    outside the known forms.
    """
    found = known_forms(text)
    taken = sorted((a, b) for _, a, b in found)
    spans = [(kind, a, b, None) for kind, a, b in found]
    near = [m.end() for m in SENSITIVE.finditer(text)]
    k = i = 0
    for m in LONG_TOKEN.finditer(text) if near else ():
        a, b = m.span()
        while k < len(near) and near[k] <= a:
            k += 1
        if not k or a - near[k - 1] > reach:
            continue
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if i < len(taken) and taken[i][0] < b:
            continue
        token = m[0]
        if any(c.isdigit() for c in token) and any(c.isalpha() for c in token):
            score = novelty(text, a, b)
            if score >= least:
                spans.append(("novel", a, b, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, identifiers: bytes, least: float = 0.8) -> DataFrame:
    """The ``spans`` of secrets in each whole text of ``docs`` (doc_id, text), in characters, ends exclusive.

    Every row gives one row; null and empty texts have no spans. ``least`` is the novelty from which a token
    without a known form counts.
    """
    ship_code(docs.sparkSession)

    def compute(batches):
        novelty = Novelty(identifiers)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float32())])
        for piece in slices(batches):
            spans = [[dict(zip(("kind", "start", "end", "novelty"), s)) for s in secrets_in(t or "", novelty, least)]
                     for t in piece.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "spans": pa.array(spans, pa.list_(kind))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, SCHEMA)
