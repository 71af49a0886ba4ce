"""Corpus jobs over one data folder, each ``(spark, data_dir) -> DataFrame``.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontamination, filter_audit, jaccard, language, merkle, mixing, neighbours, perplexity,
                          quality, secret_scan, sharding, tokens, toxicity)
from starmart.llm.training import remainder

TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(divisor: int, rest: int) -> Column:
    """Ids of this remainder are never learned from; null ids neither."""
    return F.coalesce(remainder("doc_id", divisor) == rest, F.lit(True))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~_held_out(5, 0)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """A stable shard for each document, its slot there, and its shard if one more is appended."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(sharding.assign_shards(docs, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    return sharding.number_rows(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in shared passages, with the item."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their five-word shingles."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document so that sources reach their target shares."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Unigram tokens of each document; the model comes from ``model_file`` or the folder TOKENIZER_DIR."""
    vocabulary = tokens.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return tokens.count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of three words, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = perplexity.train_model(docs.where(~_held_out(7, 2)))
    return perplexity.score_texts(docs, model).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels").where(~_held_out(4, 2)))
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~_held_out(4, 2)))
    return language.identify_languages(docs.select("doc_id", "text"), model, reject_below=0.3).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's leaf in the dataset's Merkle manifest, and whether its proof holds after tampering.

    To show that the manifest notices changes, the texts of about a third of the documents are lower-cased.
    """
    docs = _table(spark, data_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(remainder("doc_id", 3) == 0, merkle.row_hash([*values[:-1], lowered]))
    manifest = merkle.build_manifest(docs, "lang", merkle.row_hash(values), "doc_id", [tampered.alias("tampered")])

    def check(item, leaf, proof):
        siblings = F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")
        return [item["key"].alias("doc_id"), leaf.alias("leaf"), merkle.digest(siblings).alias("proof_sha256"),
                merkle.fold(F.coalesce(item["tampered"], leaf), proof).alias("folded_root")]

    root = F.lit(manifest.root)
    return merkle.proofs(spark, manifest, check).select(
        "doc_id", "leaf", F.col("root").alias("subroot"), root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in each of their 120 orders."""
    counts = filter_audit.mask_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.audit_orders(counts, "ABCDE")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each known form, and all spans with those found by novelty."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.common_identifiers(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
