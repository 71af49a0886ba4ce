"""Prepare a training corpus: drop poor, repeated and leaked documents, mix the sources, deal out shards.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage before kept, and
returns the documents it keeps; the last adds each document's shard. ``run`` writes every stage's
result as Parquet in the shared work folder and reads it again for the next, so a lost executor
never sets the pipeline back by more than a stage.

Null and empty texts pass through: the quality model scores them by their statistics, they are
nobody's duplicate, hold no leak and weigh nothing in the mixture. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, jaccard, mixing, quality, sharding
from starmart.session import new_work_dir

SHARDS = 24


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with ``_key``, which tells rows apart that share an id and differ in their text."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.7 or more."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score_quality(docs, model, "_quality").where("_quality >= 0.7").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts; of rows alike in id and text, one."""
    keyed = _keyed(docs)
    groups = jaccard.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key"), F.lit(True).alias("_out"))
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key", F.lit(False).alias("_out"))
    marks = others.unionByName(repeated).groupBy("_key").agg(F.max("_out").alias("_out"))
    marked = keyed.join(marks, "_key", "left")
    # The smallest of the repeated rows, by all columns; tasks drop the others before they are shuffled.
    once = marked.where("not _out").groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("_row"))
    return marked.where("_out is null").select(docs.columns).unionByName(once.select("_row.*"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    leaks = decontamination.find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"),
                                       spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = leaks.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(found, "_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks: not at all, once or twice."""
    used = ["doc_id", "source", "text"]
    rest = F.struct(*(c for c in docs.columns if c not in used)).alias("_rest")
    mixed = mixing.repeat_copies(mixing.mix_sources(docs.select(*used, rest)))
    return mixed.select(*used, "_rest.*").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard``."""
    return sharding.assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    data_dir = data_dir.rstrip("/")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
