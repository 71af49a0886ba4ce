"""Read the landed feeds and the stored dimensions from a data folder.

A data folder holds one Parquet dataset per table (``<name>.parquet``):
landed sales and returns rows, raw CSV lines of waiting files, the landing
listing, and the dimensions as earlier loads left them. Each is read with its
declared schema so that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart import schemas
from starmart.sources import storage


# Stored bytes behind one shuffle partition. Landed rows take about ten times their stored size in a shuffle.
_BYTES_OF_PARTITION = 4 << 20
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffled bytes that one task takes. Sorted rows take about ten times that in memory, and wide rows are slow to write,
# so Spark's own size would leave few tasks that each need much memory.
_TASK_BYTES = 16 << 20
_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Stored bytes that one task reads. It holds and sorts its rows to shuffle them, which Spark's own size makes millions.
_READ_BYTES = 16 << 20
_READ_SIZE = "spark.sql.files.maxPartitionBytes"


def read_parquet(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    rows = spark.read.schema(schema).parquet(path)
    _let_shuffles_grow(spark, path)
    return rows


def _let_shuffles_grow(spark: SparkSession, path: str) -> None:
    """Let the session's shuffles begin with as many partitions as the rows of ``path`` need.

    With a fixed number, tasks grow with the table until they spill. Spark merges partitions that turn out small,
    up to the size set here. The tasks that read the rows are kept small as well.
    """
    spark.conf.set(_TASK_SIZE, _TASK_BYTES)
    spark.conf.set(_READ_SIZE, _READ_BYTES)
    needed = -(-storage.size(spark, path) // _BYTES_OF_PARTITION)
    if needed > int(spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_FIRST_PARTITIONS, needed)


def sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "sales_rows", schemas.SALES_ROWS)


def return_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "return_rows", schemas.RETURN_ROWS)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "csv_lines", schemas.CSV_LINES)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "landed_files", schemas.LANDED_FILES)


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "customer_dim", schemas.DIM_CUSTOMER)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "product_dim", schemas.DIM_PRODUCT)


def ship_mode_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "ship_mode_dim", schemas.DIM_SHIP_MODE)


def priority_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, data_dir, "priority_dim", schemas.DIM_ORDER_PRIORITY)


@dataclass(frozen=True)
class Landing:
    """One delivery: sales rows and returns rows, loaded together."""
    sales: DataFrame
    returns: DataFrame

    @staticmethod
    def from_dir(spark: SparkSession, data_dir: str) -> "Landing":
        return Landing(sales_rows(spark, data_dir), return_rows(spark, data_dir))


@dataclass(frozen=True)
class StoredDimensions:
    """The dimensions as earlier loads left them: the targets of the next load."""
    customer: DataFrame
    product: DataFrame
    ship_mode: DataFrame
    priority: DataFrame

    @staticmethod
    def from_dir(spark: SparkSession, data_dir: str) -> "StoredDimensions":
        return StoredDimensions(customer_dim(spark, data_dir), product_dim(spark, data_dir),
                                ship_mode_dim(spark, data_dir), priority_dim(spark, data_dir))
