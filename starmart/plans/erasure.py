"""Erase customers from the warehouse: who they were goes, what was sold stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.merge import partition_filter
from starmart.plans.bronze import PARTITIONS
from starmart.plans.warehouse import Warehouse
from starmart.sources import storage
from starmart.sources.tables import BUCKET

# What each table of orders knows about a customer.
PERSONAL = {"bronze_sales": ["customer_id", *schemas.CUSTOMER_ATTRIBUTES], "fact_sales": ["customer_id"]}


def _theirs(ids: Sequence[str]) -> Column:
    return F.coalesce(F.col("customer_id").isin(list(ids)), F.lit(False))


def _without(rows: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return rows.withColumns({c: F.when(~_theirs(ids), F.col(c)) for c in columns})


def erase_customers(spark: SparkSession, wh: Warehouse, ids: Sequence[str]) -> tuple[dict[str, int], list[str]]:
    """Blank the customers ``ids`` in orders and delete them from the customer dimension.

    Only the months and customer parts that hold them are rewritten. Earlier versions of the tables that this
    process wrote are then removed, and rejected sales are cleaned. Returns the rows changed or deleted by
    table, and folders that other runs wrote and that may still hold the ids: whoever owns them must remove them.
    """
    erased, left = dict.fromkeys(wh.tables, 0), []
    for name, columns in PERSONAL.items():
        rows = wh.read(spark, name)
        # One row for each month.
        found = rows.where(_theirs(ids)).groupBy(*PARTITIONS).count().collect()
        if found:
            erased[name] = sum(r["count"] for r in found)
            months = partition_filter([tuple(r)[:2] for r in found], PARTITIONS)
            # Rows come straight from the months' files, so they need no shuffle to be written back.
            wh.table(name).overwrite_partitions(_without(rows.where(months), ids, columns), by_partition=True)
    customers = wh.table("dim_customer")
    found = wh.read(spark, "dim_customer").where(_theirs(ids)).groupBy(customers.bucket().alias(BUCKET)).count().collect()
    if found:
        erased["dim_customer"] = sum(r["count"] for r in found)
        parts = [r[BUCKET] for r in found]
        customers.overwrite_partitions(customers.read(spark, parts).where(~_theirs(ids)),
                                       replaced=[f"{BUCKET}={b}" for b in parts])
    for name in (*PERSONAL, "dim_customer"):
        if not wh.read(spark, name).where(_theirs(ids)).isEmpty():
            raise RuntimeError(f"{name} still holds a customer to erase")
        left += wh.table(name).forget_older(spark)
    for batch in storage.list_dirs(spark, f"{wh.root}/_reports"):
        path = f"{wh.root}/_reports/{batch}/rejected_sales"
        if storage.exists(spark, path) and not spark.read.parquet(path).where(_theirs(ids)).isEmpty():
            if path not in wh.own_reports:
                left.append(path)
                continue
            clean = f"{path}-without"
            _without(spark.read.parquet(path), ids, PERSONAL["bronze_sales"]).write.parquet(clean)
            storage.delete_own(spark, path)
            storage.rename(spark, clean, path)
    return erased, left
