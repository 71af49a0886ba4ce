"""Stored tables: Parquet datasets with a declared schema, written whole or not at all.

Every write goes to a new folder. A partitioned table is upserted by writing
only the partitions a change touches; a small pointer file then names, for each
partition, the folder that holds it. Readers take the newest pointer, so they see
all partitions of a write or none, and a write that fails leaves the table as it
was. An unpartitioned table is rewritten whole; readers take its newest complete
version.

Of what a process writes itself, it keeps what the newest two versions name and
removes the rest; it never removes what another run wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import names
from starmart.sources import storage

_VERSION = "version-"
# A write's folder in a partitioned table; Spark reads it as one more partition column.
_WRITE = "written"
_POINTERS = "_pointers"
# The stored partition column of a table split by a hash of its key.
BUCKET = "bucket"
# Folders and pointer files each table path received from this process, oldest first. Only these are ever pruned.
_written_here: dict[str, list[str]] = {}
# Versions kept when pruning: the current one and the one before it.
KEEP_VERSIONS = 2


@dataclass(frozen=True)
class Table:
    name: str
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    # Columns to sort by inside each partition, so Parquet row-group statistics
    # let filters on them skip data (e.g. the load time a change set filters on).
    cluster_by: tuple[str, ...] = ()
    # Parts to split a table without natural partitions into, by a hash of its keys, so that an
    # upsert rewrites only the parts it touches. Fixed for a table's life.
    buckets: int = 0

    @property
    def columns(self) -> list[str]:
        return names(self.schema)

    @property
    def stored_by(self) -> tuple[str, ...]:
        """The columns that name a partition's folder."""
        return (BUCKET,) if self.buckets else self.partition_by

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    # -- reading -------------------------------------------------------------
    def _versions(self, spark: SparkSession) -> list[str]:
        return [v for v in storage.list_dirs(spark, self.path) if v.startswith(_VERSION)
                and storage.exists(spark, f"{self.path}/{v}/_SUCCESS")]

    def _pointers(self, spark: SparkSession) -> list[str]:
        return [f for f in storage.list_files(spark, f"{self.path}/{_POINTERS}") if f.isdigit()]

    def _pointed(self, spark: SparkSession, pointer: str) -> dict[str, list[str]]:
        """The folders of each partition, as ``pointer`` names them: several only after an append."""
        return json.loads(storage.read_text(spark, f"{self.path}/{_POINTERS}/{pointer}"))

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._pointers(spark) if self.stored_by else self._versions(spark))

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table with its declared columns in declared order; empty if absent.

        ``buckets`` limits a bucketed table to some of its parts.
        """
        if self.stored_by:
            pointers = self._pointers(spark)
            folders = self._pointed(spark, pointers[-1]) if pointers else {}
            if buckets is not None:
                wanted = {f"{BUCKET}={b}" for b in buckets}
                folders = {k: v for k, v in folders.items() if k in wanted}
            paths = [f"{self.path}/{folder}" for _, held in sorted(folders.items()) for folder in held]
        else:
            paths = [f"{self.path}/{v}" for v in self._versions(spark)[-1:]]
        if not paths:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema)
        if self.stored_by:
            reader = reader.option("basePath", self.path)
        # Partition columns come back last from a Parquet read; reselect the declared order.
        return reader.parquet(*paths).select(*self.columns)

    # -- writing -------------------------------------------------------------
    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                               for f in self.schema.fields])

    def _writer(self, df: DataFrame, by_partition: bool = False):
        # INT64 microsecond timestamps carry min/max statistics (INT96 does not).
        df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        df = self._conform(df)
        if self.buckets:
            df = df.withColumn(BUCKET, self.bucket())
        if self.stored_by and not by_partition:
            # One shuffle so that each partition is written by few tasks (few files).
            df = df.hint("rebalance", *self.stored_by)
        if self.stored_by or self.cluster_by:
            df = df.sortWithinPartitions(*self.stored_by, *self.cluster_by)
        return df.write.format("parquet").option("compression", "snappy").mode("errorifexists")

    def overwrite(self, spark: SparkSession, df: DataFrame) -> None:
        """Replace the whole table."""
        if self.stored_by:
            self._publish(spark, {}, self._write_partitions(spark, df))
            return
        versions = self._versions(spark)
        nxt = int(versions[-1][len(_VERSION):]) + 1 if versions else 1
        target = f"{self.path}/{_VERSION}{nxt:08d}"
        self._writer(df).save(target)
        mine = _written_here.setdefault(self.path, [])
        mine.append(target)
        while len(mine) > KEEP_VERSIONS:
            storage.delete_own(spark, mine.pop(0))

    def overwrite_partitions(self, df: DataFrame, replaced: Iterable[str] = (), by_partition: bool = False) -> None:
        """Replace exactly the partitions present in ``df``, all at once; others stay as they are.

        ``replaced`` names partitions (``year=2024/month=1``) to drop if ``df`` has no row for them.
        ``by_partition`` says that each task of ``df`` holds rows of few partitions already, so they are written
        without a shuffle.
        """
        if not self.stored_by:
            raise ValueError(f"{self.name} is not partitioned")
        spark = df.sparkSession
        pointers = self._pointers(spark)
        before = self._pointed(spark, pointers[-1]) if pointers else {}
        written = self._write_partitions(spark, df, by_partition)
        self._publish(spark, {k: v for k, v in before.items() if k not in set(replaced)}, written)

    def forget_older(self, spark: SparkSession) -> list[str]:
        """Remove what this process wrote and the current version does not name.

        Returns the older folders that other runs wrote, which stay.
        """
        named = {f for folders in self._pointed(spark, self._pointers(spark)[-1]).values() for f in folders}
        mine, left = _written_here.get(self.path, []), []
        for folder in storage.leaf_dirs(spark, self.path, 1 + len(self.stored_by)):
            if folder in named:
                continue
            if folder in mine:
                storage.delete_own(spark, f"{self.path}/{folder}")
                mine.remove(folder)
            else:
                left.append(f"{self.path}/{folder}")
        return left

    def append(self, df: DataFrame) -> None:
        """Add rows without reading or rewriting any: partitions that exist gain one more folder."""
        if not self.stored_by:
            raise ValueError("append is for partitioned tables; rewrite small tables whole")
        spark = df.sparkSession
        pointers = self._pointers(spark)
        before = self._pointed(spark, pointers[-1]) if pointers else {}
        written = self._write_partitions(spark, df)
        self._publish(spark, before, {k: before.get(k, []) + v for k, v in written.items()})

    def create(self, spark: SparkSession) -> None:
        """Create the table empty unless it exists."""
        if self.exists(spark):
            return
        if self.stored_by:
            self._publish(spark, {}, {})
        else:
            self.overwrite(spark, spark.createDataFrame([], self.schema))

    def _write_partitions(self, spark: SparkSession, df: DataFrame, by_partition: bool = False) -> dict[str, list[str]]:
        folder = f"{_WRITE}={uuid.uuid4().hex}x"
        self._writer(df, by_partition).partitionBy(*self.stored_by).save(f"{self.path}/{folder}")
        found = storage.leaf_dirs(spark, f"{self.path}/{folder}", len(self.stored_by))
        _written_here.setdefault(self.path, []).extend(f"{folder}/{p}" for p in found)
        return {p: [f"{folder}/{p}"] for p in found}

    def _publish(self, spark: SparkSession, kept: dict[str, list[str]], written: dict[str, list[str]]) -> None:
        """Switch readers to ``kept`` and ``written``, then prune this process's own older folders."""
        pointers = self._pointers(spark)
        number = int(pointers[-1]) + 1 if pointers else 1
        storage.publish_text(spark, f"{self.path}/{_POINTERS}/{number:012d}", json.dumps(kept | written))
        named = {f for folders in (kept | written).values() for f in folders}
        for pointer in pointers[-(KEEP_VERSIONS - 1):]:
            named |= {f for folders in self._pointed(spark, pointer).values() for f in folders}
        mine = _written_here.get(self.path, [])
        for folder in [f for f in mine if f not in named]:
            storage.delete_own(spark, f"{self.path}/{folder}")
            mine.remove(folder)
