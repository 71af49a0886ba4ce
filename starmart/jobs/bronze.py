"""Jobs on Bronze and on the landed sales and returns rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import month_start, order_period
from starmart.functions.flags import is_returned
from starmart.jobs.common import DEFAULT_BATCH_TS, DEFAULT_MARK
from starmart.operators.dedup import latest_per_key
from starmart.operators.incremental import changed_since, to_micros, utc_date
from starmart.operators.merge import touched_partitions
from starmart.plans.bronze import (KEY, LANDING, PARTITIONS, bronze_changes, bronze_history, bronze_table,
                                   changes_by_landing, resolve_changes, upsert_bronze, upsert_rows)
from starmart.session import new_work_dir
from starmart.sources import landing, storage
from starmart.sources.tables import Table


def load_bronze(spark: SparkSession, data_dir: str, root: str, batch_ts) -> Table:
    """Load the whole landing of ``data_dir`` into Bronze under ``root`` as one batch.

    Rejected sales and returns whose order is not in the landing are written
    beside Bronze as reports.
    """
    table = bronze_table(root)
    ld = landing.Landing.from_dir(spark, data_dir)
    changes = bronze_changes(ld.sales, ld.returns, batch_ts)
    upsert_bronze(spark, table, changes)
    batch = to_micros(batch_ts)
    changes.rejected.write.mode("overwrite").parquet(f"{root}/_reports/{batch:020d}/rejected_sales")
    changes.unmatched_returns.write.mode("overwrite").parquet(
        f"{root}/_reports/{batch:020d}/unmatched_returns")
    return table


def load_bronze_sales(spark: SparkSession, data_dir: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return load_bronze(spark, data_dir, new_work_dir(spark, "bronze"), batch_ts).read(spark)


def replay(spark: SparkSession, sales: DataFrame, returns: DataFrame, root: str, merge_after: int = 512) -> Table:
    """Apply every landing in ascending landing time to Bronze under ``root``.

    Each landing is one batch with ``batch_ts`` = its landing time. Returns join
    only to sales of their own landing.
    """
    return apply_in_order(spark, changes_by_landing(sales, returns), root, merge_after, by_landing=True)


def apply_in_order(spark: SparkSession, changes: DataFrame, root: str, merge_after: int = 512,
                   by_landing: bool = False) -> Table:
    """Apply ``changes`` (a Bronze row for each key and landing) landing by landing.

    All landings' changes are laid out in Bronze's change log in one pass. Each landing is
    then applied by publishing its name, and after every ``merge_after`` landings, and the last, the
    new part of the log is merged into the table. So a landing costs what it delivers, not the months it touches.
    A merge rewrites nearly all months, as late orders touch them, so it waits for many landings.
    Reads of the table in between include every landing applied so far. ``by_landing`` says that each task of
    ``changes`` holds few landings already, so they are written without a shuffle.
    """
    table = bronze_table(root)
    stored = replace(table, changes_at="")
    changes = changes.withColumn(LANDING, F.unix_micros("modified_ts"))
    ((changes if by_landing else changes.hint("rebalance", LANDING))
     .write.mode("errorifexists").partitionBy(LANDING).parquet(table.changes_at))
    times = sorted(int(d.partition("=")[2]) for d in storage.list_dirs(spark, table.changes_at) if LANDING in d)
    for first in range(0, len(times), merge_after):
        part = times[first:first + merge_after]
        for landing_time in part:
            table.apply(spark, landing_time)
        new = table.changes(spark, part)
        touched = touched_partitions(new, PARTITIONS)
        if stored.exists(spark):
            upsert_rows(spark, stored, resolve_changes(new), touched)
        else:
            # Shuffled once, by ranges of months, both to find each key's last change and to write.
            upsert_rows(spark, stored, resolve_changes(new.repartitionByRange(*KEY)), touched, True, None, True)
        table.merged(spark, part[-1])
    return table


def replay_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "replay")
    return replay(spark, landing.sales_rows(spark, data_dir), landing.return_rows(spark, data_dir),
                  root).read(spark)


def landing_outcomes(sales: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What whole-or-nothing loading makes of each landing in ``sales``.

    Returns the outcome of each landing, the keys for which a refused one holds several different rows, and the
    Bronze rows of the accepted ones. Whether a landing is refused depends on its own rows only, so all are
    decided in one pass.
    """
    per_landing = ["landed_ts", *KEY]
    # Shuffled first: few rows are equal, so comparing those of each file before the shuffle only takes memory.
    rows = (sales.where("order_id is not null").drop("file_name").repartition("order_id").distinct()
            .withColumns(order_period()))
    keys = rows.groupBy(*per_landing).agg(F.count(F.lit(1)).alias("row_count"))
    repeated = keys.where("row_count > 1")
    refused = repeated.groupBy("landed_ts").agg(F.count(F.lit(1)).alias("repeated_keys"))
    accepted = rows.join(refused, "landed_ts", "left_anti")
    counts = accepted.groupBy("landed_ts").agg(F.count(F.lit(1)).alias("keys"))
    # A key is added by the first accepted landing that holds it.
    added = (accepted.groupBy(*KEY).agg(F.min("landed_ts").alias("landed_ts"))
             .groupBy("landed_ts").agg(F.count(F.lit(1)).alias("inserted")))
    outcome = (sales.select("landed_ts").distinct().join(refused, "landed_ts", "left")
               .join(counts, "landed_ts", "left").join(added, "landed_ts", "left").na.fill(0))
    # One row for each landing.
    so_far = Window.orderBy("landed_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outcome = outcome.select("landed_ts", (F.col("repeated_keys") > 0).alias("refused"), "repeated_keys", "inserted",
                             (F.col("keys") - F.col("inserted")).alias("updated"),
                             F.sum("inserted").over(so_far).alias("bronze_rows"))
    changes = accepted.withColumns({"return_flag": F.lit(None).cast("string"), "created_ts": F.col("landed_ts"),
                                    "modified_ts": F.col("landed_ts")}).select(*schemas.names(schemas.BRONZE_SALES))
    return outcome, repeated, changes


def refuse_conflicting_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each landing whole or, if it holds different rows for one key, not at all; returns the log.

    The log and the keys that caused refusals are stored beside Bronze.
    """
    root = new_work_dir(spark, "whole-landings")
    outcome, repeated, changes = landing_outcomes(landing.sales_rows(spark, data_dir))
    repeated.write.parquet(f"{root}/_reports/refused_keys")
    apply_in_order(spark, changes, root)
    outcome.write.parquet(f"{root}/_reports/landings")
    return spark.read.parquet(f"{root}/_reports/landings")


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, returned rows and the last change per Bronze partition after the whole history."""
    history = bronze_history(landing.sales_rows(spark, data_dir), landing.return_rows(spark, data_dir))
    return history.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(is_returned("return_flag").cast("bigint")).alias("returned"),
        F.max("modified_ts").alias("last_modified_ts"))


def sales_with_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale paired with each return of its order id (left join; landing times ignored)."""
    sales = landing.sales_rows(spark, data_dir).select(
        "order_id", "order_date", "quantity", "sales", "file_name", "landed_ts")
    rets = (landing.return_rows(spark, data_dir).where(F.col("order_id").isNotNull())
            .select(F.col("order_id").alias("_rid"), "return_flag",
                    F.col("file_name").alias("return_file_name")))
    return (sales.join(rets, sales["order_id"] == rets["_rid"], "left")
            .select("order_id", "order_date", "quantity", "sales", "file_name", "landed_ts",
                    "return_flag", "return_file_name"))


def latest_row_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = landing.sales_rows(spark, data_dir)
    return latest_per_key(sales.where(F.col("order_id").isNotNull()), ["order_id"],
                          order_by=["landed_ts", "order_date"], hot_keys=False).select(*sales.columns)


def preview_bronze(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` Bronze rows in key order (a distributed top-n, not a sort of everything)."""
    ld = landing.Landing.from_dir(spark, data_dir)
    rows = bronze_changes(ld.sales, ld.returns, DEFAULT_BATCH_TS).rows
    return (rows.orderBy(*[F.col(k).asc_nulls_first() for k in KEY]).limit(n)
            .select("order_year", "order_month", "order_id", "order_date", "customer_id", "product",
                    "quantity", "sales", "return_flag"))


def batch_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: rows, rejected rows, keys, keys new to Bronze, updated keys, unmatched returns."""
    sales = landing.sales_rows(spark, data_dir)
    returns = landing.return_rows(spark, data_dir)
    per_rows = sales.groupBy("landed_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("order_id").isNull().cast("bigint")).alias("rejected"))
    key_landings = (sales.where(F.col("order_id").isNotNull()).withColumns(order_period())
                    .select(*KEY, "landed_ts").distinct())
    per_keys = key_landings.groupBy("landed_ts").agg(F.count(F.lit(1)).alias("keys"))
    # A key is new in the first landing that has it.
    per_new = (key_landings.groupBy(*KEY).agg(F.min("landed_ts").alias("landed_ts"))
               .groupBy("landed_ts").agg(F.count(F.lit(1)).alias("inserted")))
    sold = sales.where(F.col("order_id").isNotNull()).select("order_id", "landed_ts").distinct()
    per_unmatched = (returns.join(sold, ["order_id", "landed_ts"], "left_anti")
                     .groupBy("landed_ts").agg(F.count(F.lit(1)).alias("unmatched_returns")))
    landings = sales.select("landed_ts").union(returns.select("landed_ts")).distinct()
    out = (landings.join(per_rows, "landed_ts", "left").join(per_keys, "landed_ts", "left")
           .join(per_new, "landed_ts", "left").join(per_unmatched, "landed_ts", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "landed_ts", F.coalesce("rows", zero).alias("rows"), F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce("keys", zero).alias("keys"), F.coalesce("inserted", zero).alias("inserted"),
        (F.coalesce("keys", zero) - F.coalesce("inserted", zero)).alias("updated"),
        F.coalesce("unmatched_returns", zero).alias("unmatched_returns"))


def partitions_touched_by_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = landing.sales_rows(spark, data_dir).where(F.col("order_id").isNotNull())
    return (sales.withColumns(order_period()).groupBy("landed_ts", "order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("order_id").alias("distinct_orders")))


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns with no sale of the same order id in their own landing, and whether it sold earlier."""
    sales = landing.sales_rows(spark, data_dir).where(F.col("order_id").isNotNull())
    returns = landing.return_rows(spark, data_dir)
    same_landing = sales.select("order_id", "landed_ts").distinct()
    missing = returns.join(same_landing, ["order_id", "landed_ts"], "left_anti")
    first_sale = sales.groupBy("order_id").agg(F.min("landed_ts").alias("_first_sold"))
    return (missing.join(first_sale, "order_id", "left")
            .withColumn("sold_earlier", F.coalesce(F.col("_first_sold") < F.col("landed_ts"), F.lit(False)))
            .select(*schemas.names(schemas.RETURN_ROWS), "sold_earlier"))


def sales_changed_since(spark: SparkSession, data_dir: str, mark=DEFAULT_MARK) -> DataFrame:
    return changed_since(landing.sales_rows(spark, data_dir), mark, "landed_ts").select(
        "order_id", "order_date", "quantity", "sales", "customer_id", "file_name", "landed_ts")


def returns_flagged_since(spark: SparkSession, data_dir: str, mark=DEFAULT_MARK) -> DataFrame:
    rets = changed_since(landing.return_rows(spark, data_dir), mark, "landed_ts")
    return rets.where(is_returned("return_flag")).select("order_id", "return_flag", "file_name", "landed_ts")


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered more than once: copies, distinct versions, landings and months."""
    sales = landing.sales_rows(spark, data_dir).where(F.col("order_id").isNotNull())
    # Most orders come once: leave them out before rows are compared. Counted in a window, so whole rows are shuffled
    # once, and the comparison finds each order's rows together.
    sales = sales.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("order_id"))).where("_copies >= 2")
    # count(DISTINCT struct(...)) counts NULL-holding tuples too, NULLs equal.
    return sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.struct(*schemas.SALES_COLUMNS)).alias("versions"),
        F.countDistinct("landed_ts").alias("landings"),
        F.countDistinct(F.struct(F.year("order_date"), F.month("order_date"))).alias("months"),
        F.min("landed_ts").alias("first_landed_ts"), F.max("landed_ts").alias("last_landed_ts"))


def late_arriving_sales(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Sales landing more than ``days`` after their order date, per landing month and order year."""
    sales = landing.sales_rows(spark, data_dir)
    landed = utc_date(F.col("landed_ts"))
    lag = F.datediff(landed, F.col("order_date"))
    late = (sales.where(F.col("order_date").isNotNull())
            .select(month_start(landed).alias("landing_month"),
                    F.year("order_date").cast("int").alias("order_year"), lag.alias("_lag"))
            .where(F.col("_lag") > F.lit(days)))
    return late.groupBy("landing_month", "order_year").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("_lag").cast("int").alias("max_lag_days"))


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed sales file: rows, distinct rows and the defects that lose or repeat sales.

    Equal rows are counted first, then those of each order, then each file's.
    """
    sales = landing.sales_rows(spark, data_dir)
    c = F.col
    missing_lookup = (c("product_category").isNull() | c("product").isNull() | c("ship_mode").isNull()
                      | c("order_priority").isNull())
    defects = {"missing_order_id": c("order_id").isNull(), "missing_lookup": missing_lookup,
               "missing_order_date": c("order_date").isNull(),
               "ship_before_order": c("shipping_date") < c("order_date")}
    rows = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("row_count"))
    per_order = rows.groupBy("file_name", "order_id").agg(
        F.max("landed_ts").alias("landed_ts"), F.sum("row_count").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(cond, c("row_count")).otherwise(0)).alias(name) for name, cond in defects.items()])
    return per_order.groupBy("file_name").agg(
        F.max("landed_ts").alias("landed_ts"), F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"), F.count("order_id").alias("distinct_order_ids"),
        *[F.sum(name).alias(name) for name in defects])


def quarantine_reason():
    """The first rule a sale fails, or NULL if it may flow on to the fact."""
    c = F.col
    return (F.when(c("order_id").isNull(), "missing_order_id")
            .when(c("product_category").isNull() | c("product").isNull(), "missing_product")
            .when(c("ship_mode").isNull(), "missing_ship_mode")
            .when(c("order_priority").isNull(), "missing_priority"))


QUARANTINE_COLUMNS = ["reason", "order_id", "order_date", "ship_mode", "product_category", "product",
                      "order_priority", "customer_id", "file_name", "landed_ts"]


def quarantine_invalid_sales(spark: SparkSession, data_dir: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    """Set aside sales that cannot enter Bronze or reach the fact, in their own table.

    Keyable rows still flow into Bronze; the quarantine table is returned.
    """
    root = new_work_dir(spark, "quarantine")
    ld = landing.Landing.from_dir(spark, data_dir)
    flagged = ld.sales.withColumn("reason", quarantine_reason())
    quarantined = flagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    quarantined.write.mode("errorifexists").parquet(f"{root}/quarantined_sales")
    upsert_bronze(spark, bronze_table(root), bronze_changes(ld.sales, ld.returns, batch_ts))
    return spark.read.parquet(f"{root}/quarantined_sales").select(*QUARANTINE_COLUMNS)

