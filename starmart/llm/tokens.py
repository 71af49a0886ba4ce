"""Token counts of a unigram tokenizer, without making the tokens.

The tokenizer picks the segmentation with the greatest sum of piece scores.
An Aho-Corasick automaton of the vocabulary lists all pieces that end at each
character; dynamic programming carries the best score and its number of
pieces from character to character. Ties fall as in the tokenizer: of two equal
scores for the same end, the longer last piece stands. Characters that are no
piece count as unknown at ten below the least score, and then as their UTF-8 bytes if
the vocabulary has byte pieces, else a run of them as one.

Pieces hold word marks at their beginning only, so no piece crosses into the next word and words are counted
by themselves, each different word once while a bounded table remembers it.
A vocabulary with other pieces is applied to whole texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import text as T
from starmart.session import ship_code

_MARK = "▁"
_PARTS = re.compile(" *[^ ]+| +$")


@dataclass
class Vocabulary:
    scores: dict[str, float]
    bytes_fall_back: bool
    lowest: float

    @property
    def by_word(self) -> bool:
        return _MARK in self.scores and not any(re.search(f"[^{_MARK}]{_MARK}", p) for p in self.scores)


def load_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file, read where this is called."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                    or model.is_unused(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain},
                      any(model.is_byte(i) for i in ids), min(model.get_score(i) for i in ids))


class Counter(dict):
    """Piece counts by word; a word that is missing is counted and kept, up to ``limit`` words."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 400_000):
        import ahocorasick

        super().__init__()
        self.limit, self.by_word = limit, vocabulary.by_word
        self.fall_back, self.unknown = vocabulary.bytes_fall_back, vocabulary.lowest - 10
        self.single = {p for p in vocabulary.scores if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = self.segment(word.replace(" ", _MARK))
        return found

    def segment(self, word: str) -> int:
        """Pieces of the best segmentation; ``word`` has marks for blanks."""
        n = len(word)
        best, pieces, open_run = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        odd = [] if self.single.issuperset(word) else [i for i, c in enumerate(word) if c not in self.single]
        odd.append(n)
        k = 0

        def pass_unknown(upto):
            # A character that is no piece ends at i + 1 as unknown, unless a longer piece scores as much.
            nonlocal k
            while odd[k] < upto:
                i = odd[k]
                score = best[i] + self.unknown
                if best[i + 1] is None or score > best[i + 1]:
                    best[i + 1] = score
                    size = len(word[i].encode()) if self.fall_back else int(not open_run[i])
                    pieces[i + 1], open_run[i + 1] = pieces[i] + size, True
                k += 1

        for last, (length, score) in self.automaton.iter(word):
            end = last + 1
            if odd[k] < last:
                pass_unknown(last)
            score += best[end - length]
            if best[end] is None or score > best[end]:
                best[end], pieces[end], open_run[end] = score, pieces[end - length] + 1, False
        pass_unknown(n)
        return pieces[n]

    def count(self, text: str | None) -> int:
        """Tokens of a text, begun by a word mark as the tokenizer does; null and empty have none."""
        if not text:
            return 0
        text = " " + text
        if not self.by_word:
            return self.segment(text.replace(" ", _MARK))
        return sum(map(self.__getitem__, _PARTS.findall(text.replace(_MARK, " "))))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, name: str = "n_tokens") -> DataFrame:
    """All columns of ``docs`` and the number of tokens of ``text``; a column called ``name`` is replaced."""
    import pyarrow as pa

    spark: SparkSession = docs.sparkSession
    ship_code(spark)
    docs = docs.drop(name)
    schema = docs.select("*", F.lit(0).cast("long").alias(name)).schema
    # The vocabulary's size does not depend on the corpus.
    shared = spark.sparkContext.broadcast(vocabulary)

    def compute(batches):
        counter = Counter(shared.value)
        for piece in T.slices(batches):
            found = np.array([counter.count(t) for t in piece.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found)], names=[*piece.schema.names, name])

    return docs.mapInArrow(compute, schema)
