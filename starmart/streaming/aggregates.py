"""Running aggregates over the sales stream, restartable from their checkpoints.

Both keep their results as one small table of changes per micro-batch
(``batch=<id>``). ``foreachBatch`` may run a micro-batch again after a
failure; it then overwrites that batch's folder, so every micro-batch counts
exactly once. The current result is computed from all changes.

* ``weekly_sales`` drops late rows: the watermark at a micro-batch is the
  greatest order date of all earlier micro-batches minus the delay, and a
  row strictly earlier than it (or without an order date) is dropped. This is
  evaluated per row; Spark's own event-time watermark only drops a row once
  its whole window has closed, which would keep some of these rows.
* ``region_totals`` counts each order once, in its latest version (greatest
  landing time, then order date, then row). A micro-batch stores the latest
  version it holds of each of its orders, so it costs what it delivers; the totals
  take the latest of those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import week_start
from starmart.functions.measures import line_value
from starmart.operators.dedup import latest_per_key
from starmart.sources import storage


def _batch_dir(root: str, kind: str, batch_id: int) -> str:
    return f"{root}/{kind}/batch={batch_id:012d}"


def _run(stream_df: DataFrame, each_batch, checkpoint: str) -> None:
    query = (stream_df.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .outputMode("update").trigger(availableNow=True).start())
    query.awaitTermination()


# -- weekly totals with a watermark ----------------------------------------------------------

WEEKLY = "week_start date, order_rows bigint, sales_sum double, batch bigint"


def _mark_path(root: str, batch_id: int) -> str:
    return f"{root}/marks/{batch_id:012d}"


def _newest_before(spark: SparkSession, root: str, batch_id: int):
    """Greatest order date of all micro-batches before ``batch_id`` (a running value per batch)."""
    earlier = [int(n) for n in storage.list_files(spark, f"{root}/marks") if n.isdigit() and int(n) < batch_id]
    if not earlier:
        return None
    text = storage.read_text(spark, _mark_path(root, max(earlier)))
    return dt.date.fromisoformat(text) if text else None


def weekly_sales(spark: SparkSession, stream_df: DataFrame, root: str, checkpoint: str,
                 delay_days: int = 28) -> None:
    """Maintain weekly order totals (weeks start on Monday) over ``stream_df``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        newest = _newest_before(spark, root, batch_id)
        kept = batch.where(F.col("order_date").isNotNull())
        if newest is not None:
            kept = kept.where(F.col("order_date") >= F.lit(newest - dt.timedelta(days=delay_days)))
        delta = kept.groupBy(week_start("order_date").alias("week_start")).agg(
            F.count(F.lit(1)).alias("order_rows"), F.sum(line_value()).alias("sales_sum"))
        delta.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(_batch_dir(root, "weeks", batch_id))
        # A one-row aggregate: the running greatest order date after this micro-batch.
        here = batch.agg(F.max("order_date")).first()[0]
        running = max([d for d in (newest, here) if d is not None], default=None)
        storage.write_text(spark, _mark_path(root, batch_id), running.isoformat() if running else "")

    _run(stream_df, each_batch, checkpoint)


def weekly_sales_result(spark: SparkSession, root: str) -> DataFrame:
    weeks = spark.read.schema(WEEKLY).parquet(f"{root}/weeks")
    return weeks.groupBy("week_start").agg(F.sum("order_rows").cast("bigint").alias("order_rows"),
                                           F.sum("sales_sum").alias("sales_sum"))


# -- latest version per order, totals per region ---------------------------------------------

def _latest_versions(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.where("order_id is not null"), ["order_id"], order_by=["landed_ts", "order_date"],
                          hot_keys=False)


def region_totals(spark: SparkSession, stream_df: DataFrame, root: str, checkpoint: str) -> None:
    """Maintain order counts and sales per region, each order counted once in its latest version."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _latest_versions(batch).write.mode("overwrite").parquet(_batch_dir(root, "versions", batch_id))

    _run(stream_df, each_batch, checkpoint)


def region_totals_result(spark: SparkSession, root: str) -> DataFrame:
    versions = spark.read.schema(schemas.SALES_ROWS).parquet(f"{root}/versions")
    return _latest_versions(versions).groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(line_value()).alias("sales_sum"))
