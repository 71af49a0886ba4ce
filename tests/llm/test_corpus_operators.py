"""Corpus operators against brute force, exact references and held-out labels, on small made-up rows."""

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import (decontamination, jaccard, language, mixing, neighbours, perplexity, quality, sharding,
                          signature_tree, text, tokens, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "Ünï CODE wörds", "a b c d", "x " * 30_000]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, size int"


def documents(spark, texts):
    """Made-up documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], None, "own", 7)
                                  for i, t in enumerate(texts)], DOCUMENTS)


def sentences(n, seed=1, words=40):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(500)}" for _ in range(words)) for _ in range(n)]


def shingle_set(t):
    w = WORD.findall((t or "").lower())
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_words_and_shingles_match_python():
    texts = [*ODD, *sentences(20), "a b a b a b a b a b"]
    found = text.words(pa.array(texts))
    assert found.counts.tolist() == [len(WORD.findall(t or "")) for t in texts]
    _, first = text.shingles(found, 5)
    assert np.diff(first).tolist() == [len(shingle_set(t)) for t in texts]
    assert text.words(pa.array(["Hello"])).hashes[0] == text.words(pa.array([None, "say hello"])).hashes[1]


def test_similar_documents_match_brute_force(spark):
    rng, texts = random.Random(5), [*ODD, "one", "a b c d"]
    for base in sentences(12, words=60):
        for _ in range(8):
            w = base.split()
            for _ in range(rng.randrange(4)):
                w[rng.randrange(len(w))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(w))
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(
        documents(spark, texts), part=8).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_signature_tree_loses_no_similar_pair():
    rng = np.random.default_rng(2)
    base = [rng.choice(10**6, 100, replace=False) for _ in range(20)]
    sets = [set(b[:rng.integers(85, 101)].tolist()) for b in base for _ in range(5)]
    sets.sort(key=len)
    bits = np.zeros((len(sets), 2048), bool)
    for i, s in enumerate(sets):
        bits[i, np.array(list(s)) % 2048] = True
    tree = signature_tree.build(np.array([len(s) for s in sets]), np.packbits(bits, axis=1).view(np.uint64))
    found = set(zip(*(x.tolist() for x in signature_tree.matches(tree, tree, 80))))
    alike = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
             if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert alike <= found and len(found) < len(alike) + 100


def test_neighbours_with_everything_visited_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in rng.integers(-9, 10, 6)] for _ in range(150)]
    vectors[10:40] = [vectors[0]] * 30
    rows = [*enumerate(vectors), (900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5, cells=4, visit=1.0).collect()
    want = {}
    for q in range(0, 150, 10):
        near = sorted((float(np.linalg.norm(np.subtract(v, vectors[q]))), i) for i, v in enumerate(vectors) if i != q)
        want |= {(q, k): i for k, (_, i) in enumerate(near[:5], 1)}
    assert {(r.query_id, r["rank"]): r.vec_id for r in got} == want
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_neighbour_cells_come_in_order():
    rng = np.random.default_rng(0)
    left, right = rng.random(7), rng.random(5)
    sums = [left[i] + right[j] for i, j in neighbours.cells_by_distance(left, right)]
    assert len(sums) == 35 and sums == sorted(sums)


def test_toxicity_and_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    texts = sentences(400, words=30)
    bad = [i % 3 == 0 for i in range(400)]
    # Made-up insults mark toxic texts, bars mark poor ones.
    toxic = [t + " " + rng.choice(["you fool", "utter rubbish"]) if b else t for t, b in zip(texts, bad)]
    poor = [t.replace(" ", " | ") if b else t for t, b in zip(texts, bad)]
    labels = spark.createDataFrame([(i, int(b), int(not b)) for i, b in enumerate(bad) if i < 300],
                                   "doc_id long, toxic int, quality int")
    docs = documents(spark, [*toxic, None, ""])
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), "p").collect()
    assert all((r.p >= 0.5) == bad[r.doc_id] for r in rows if r.doc_id < 400) and rows[0].score == "own"
    docs = documents(spark, [*poor, None, ""])
    rows = quality.score_quality(docs, quality.fit_quality(docs, labels), "p").collect()
    assert all((r.p >= 0.7) != bad[r.doc_id] for r in rows if r.doc_id < 400) and len(rows) == 402
    none = quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0)))
    assert {r.score for r in none.collect()} == {0.5}


def test_languages(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ein", "erp"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 - !", "bb"), (502, "", None)],
                                 "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 60"))
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert got == {i: lang for i, _, lang in rows} | {500: "und", 501: "und", 502: "und"}


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("key"), F.lit(1).alias("slot"))
    both = sharding.assign_shards(sharding.assign_shards(rows, "key", 8), "key", 9, "grown")
    got = sharding.number_rows(both).collect()
    assert all(r.grown in (r.shard, 8) for r in got) and len({r.shard for r in got if r.key is None}) == 1
    for s in range(8):
        own = sorted(r.slot for r in got if r.shard == s)
        assert own == list(range(len(own))) and sum(r.key is not None for r in got if r.shard == s) > 250


def test_tiles_find_reordered_passages():
    item = np.arange(20, dtype=np.uint64)
    document = np.concatenate([np.arange(100, 110), item[12:], np.arange(200, 205), item[:12]]).astype(np.uint64)
    assert decontamination.tiles(item, document, 5) == [(0, 23, 12), (12, 10, 8)]


def test_leaks(spark):
    items = [*sentences(5, seed=8, words=24), "too short", None]
    first = items[0].split()
    texts = [*ODD, *sentences(10), "Say: " + ", ".join(first[12:] + ["then"] + first[:12]).upper(), items[3]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_leaks(documents(spark, texts), benchmark, block_bytes=200).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(17, 0, 1.0), (18, 3, 1.0)}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_one_run(spark):
    items = ["Only four words here!", "two words", "", None, sentences(1, seed=8, words=24)[0]]
    texts = ["x only four words, here y", "only four words there", "words here two", "two", None, "a two words two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.tiles[0].document_word) for r in got} == {(0, 0, 4, 1), (5, 1, 2, 1)}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.where("item_id < 1")).count() == 1


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(10, [1.0]), (11, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table, k=2).collect()
    assert {r.query_id for r in got} == {r.vec_id for r in got} == set(range(6))


def test_recall_of_neighbours_at_the_default_setting(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12_000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 400 = 0")).collect()
    near = {q: set(np.argsort(((vectors - vectors[q]) ** 2).sum(1))[1:11].tolist()) for q in range(0, 12_000, 400)}
    assert sum(r.vec_id in near[r.query_id] for r in got) >= 0.9 * 10 * len(near)


def test_sampled_languages_are_those_with_the_smallest_hashes(spark):
    docs = spark.createDataFrame([(i, "Die der das und" if i % 9 else "the of and to", "de" if i % 9 else "en")
                                  for i in range(3000)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs, max_rows=20)
    found = language.identify_languages(docs, model).groupBy("lang", "lang_pred").count().collect()
    assert {(r.lang, r.lang_pred) for r in found} == {("de", "de"), ("en", "en")}


def test_cube_flight_keeps_totals():
    rng = np.random.default_rng(1)
    size = np.sort(rng.integers(1, 500, 1000))[::-1]
    taken = mixing.fly(np.full(1000, 0.3), size, rng, land=True)
    assert set(taken) == {0.0, 1.0} and abs(taken.sum() - 300) <= 2
    assert abs((taken * size).sum() - 0.3 * size.sum()) <= size.max()


def test_targets_reshare_what_small_sources_cannot_take():
    got = mixing.targets({"a": 100, "b": 10, None: 0}, {"a": 1, "b": 5, None: 2}, 1.5, 2.0)
    assert got == {"a": 145.0, "b": 20.0, None: 0.0}


def test_mixture(spark):
    docs = documents(spark, [*ODD[:6], *sentences(300)])
    mixed = mixing.mix_sources(docs.drop("size"), block=50)
    rows = mixed.collect()
    assert len(rows) == 306 and sorted(mixed.collect()) == sorted(rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 80
    assert mixing.repeat_copies(mixed).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixture_balances_a_document_with_a_tenth_of_its_source(spark):
    docs = spark.createDataFrame(
        [(f"s{k}", i, " ".join(["word"] * (450 if i == 0 else 30 + i % 21))) for k in range(8) for i in range(101)],
        "source string, doc_id long, text string")
    rows = mixing.mix_sources(docs, weights=(1,), share=0.3).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(rows) == 8 and all(abs(r.taken - r.target) <= 50 for r in rows)


def test_token_counts_equal_the_tokenizer(spark):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    exact = Tokenizer(Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())],
                              0, True))
    texts = [*ODD, "  two  blanks ", "日本語 😀 text", "tab\there", *sentences(20)]
    got = tokens.count_tokens(documents(spark, texts), tokens.load_vocabulary(path)).collect()
    assert [r.n_tokens for r in sorted(got)] == [
        len(exact.encode(("▁" + t).replace(" ", "▁")).ids) if t else 0 for t in texts]


class PlainModel:
    """Interpolated modified Kneser-Ney in dictionaries."""

    def __init__(self, texts, order):
        self.order, self.counts = order, {order: Counter()}
        for t in texts:
            self.counts[order].update(self.runs(t))
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(run[1:] for run in self.counts[n + 1])
        self.discounts, self.followers = {}, {n: defaultdict(list) for n in self.counts}
        for n, counts in self.counts.items():
            few = [max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4)]
            y = few[0] / (few[0] + 2 * few[1])
            self.discounts[n] = [0] + [min(max(k - (k + 1) * y * few[k] / few[k - 1], 0.1 * k), 0.9 * k) for k in (1, 2, 3)]
            for run, c in counts.items():
                self.followers[n][run[:-1]].append(c)

    def runs(self, t):
        tokens = ["<s>"] * (self.order - 1) + WORD.findall((t or "").lower()) + ["</s>"]
        return [tuple(tokens[i:i + self.order]) for i in range(len(tokens) - self.order + 1)]

    def p(self, run):
        if not run:
            return 1 / (len(self.counts[1]) + 1)
        d, after = self.discounts[len(run)], self.followers[len(run)].get(run[:-1], [])
        if not after:
            return self.p(run[1:])
        c = self.counts[len(run)][run]
        return (max(c - d[min(c, 3)], 0) + sum(d[min(k, 3)] for k in after) * self.p(run[1:])) / sum(after)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_text_probabilities_match_a_plain_model(spark, order):
    rng = random.Random(3)
    texts = [*ODD, *(" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(30))) for _ in range(150))]
    plain = PlainModel(texts, order)
    # Small buckets, so that runs lie in many files.
    model = perplexity.train_model(documents(spark, texts), order, bucket_bytes=4000)
    asked = [*texts, "a b zzz a", "never seen", "a " * 20_000]
    found = perplexity.score_texts(documents(spark, asked), model).collect()
    assert len(found) == len(asked) and model.side > 2
    for r in found:
        runs = plain.runs(asked[r.doc_id])
        assert r.n_tokens == len(runs) and r.score == pytest.approx(sum(math.log10(plain.p(run)) for run in runs))
        assert r.n_known == sum(run[-1:] in plain.counts[1] for run in runs)
    tokens = [w for t in texts for w in WORD.findall((t or "").lower())] + ["</s>"] * len(texts)
    assert (model.tokens, model.words) == (len(tokens), len(set(tokens)))


def test_language_model_probabilities_sum_to_one(spark):
    model = perplexity.train_model(documents(spark, ["a b a c", "a b b", "c a b", None]))
    word = {t: text.words(pa.array([t])).hashes[0] for t in ("a", "b", "c", "zzz")}
    for before in itertools.product(word.values(), repeat=2):
        # Every known token, and one unknown word for all others.
        last = np.array([*word.values(), perplexity._END], np.uint64)
        run = [*(np.full(len(last), w, np.uint64) for w in before), last]
        assert perplexity._probabilities(perplexity._Files(model), run)[0].sum() == pytest.approx(1)


def test_language_model_of_no_text(spark):
    docs = documents(spark, ["a", None])
    found = perplexity.score_texts(docs, perplexity.train_model(docs.limit(0))).collect()
    assert len(found) == 2 and all(r.base_score == pytest.approx(0) and r.score == pytest.approx(0) for r in found)
    with pytest.raises(ValueError):
        perplexity.train_model(docs, order=1)
    assert perplexity._address("s3a://bucket/work") == "s3://bucket/work"


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    clean = sentences(60, words=50)
    item = sentences(1, seed=9, words=30)[0]
    texts = [*clean, clean[0], clean[1] + " more", item + " " + clean[2][:40], None, ""]
    docs = documents(spark, texts).drop("score", "size")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality classifier"](spark, docs, str(tmp_path)).columns == docs.columns
    kept = stages["n-gram Jaccard join"](spark, docs.union(docs.where("doc_id = 5")), str(tmp_path))
    assert kept.count() == len(texts) - 2
    left = stages["benchmark decontamination"](spark, docs, str(tmp_path))
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()} == {62}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard"] and out.count() > 0
