"""Bronze: landed sales with their return flags, one row per order key.

The key is ``(order_year, order_month, order_id)`` with year and month taken
from the order date; a NULL date gives the NULL partition and NULLs match
NULLs. A sale without an order id cannot be keyed and is rejected (reported,
never silently dropped). Several rows of one key in a landing collapse to the
most recently landed one, ties broken by the greatest row column by column.

A sale's return flag comes from the returns delivered with it: 'Yes' if any
of them says exactly 'Yes', else the greatest value given, else NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import order_period
from starmart.functions.flags import combined_return_flag
from starmart.operators.incremental import ts_lit
from starmart.operators.merge import touched_partitions, upsert_partitioned
from starmart.sources import storage
from starmart.sources.tables import Table

KEY = ("order_year", "order_month", "order_id")
PARTITIONS = ("order_year", "order_month")
# Folder level of a landing's changes in the change log.
LANDING = "landing_micros"
# Columns a matched Bronze row takes from the new delivery.
REPLACED = [c for c in schemas.SALES_COLUMNS if c != "order_id"] + ["return_flag"]


@dataclass(frozen=True)
class BronzeChanges:
    """What one landing does to Bronze."""
    rows: DataFrame               # one row per key, in Bronze's schema
    rejected: DataFrame           # sales rows that cannot be keyed
    unmatched_returns: DataFrame  # returns whose order is not in the landing
    keyed_sales: DataFrame        # the keyable sales rows with their period (before dedup)
    by_partition: bool = False    # whether each task of ``rows`` holds few months


def return_flags(returns: DataFrame, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """One flag per order (or per ``by`` tuple), combining all its return rows."""
    return (returns.where(F.col("order_id").isNotNull())
            .groupBy(*by).agg(combined_return_flag("return_flag").alias("return_flag")))


def bronze_changes(sales: DataFrame, returns: DataFrame, batch_ts,
                   rank: Sequence[str] = ("landed_ts",)) -> BronzeChanges:
    """Key, deduplicate and flag one landing; stamp every row with ``batch_ts``.

    ``rank`` names the columns that pick a key's row first (all descending);
    the remaining ties go to the greatest row in table order.
    """
    rejected = sales.where(F.col("order_id").isNull())
    keyed = sales.where(F.col("order_id").isNotNull()).withColumns(order_period())
    latest = _latest_flagged(keyed, return_flags(returns), [c for c in rank if c in sales.columns],
                             [c for c in sales.columns if c != "order_id"])
    stamp = ts_lit(batch_ts)
    rows = latest.withColumns({"created_ts": stamp, "modified_ts": stamp}).select(
        *schemas.names(schemas.BRONZE_SALES))
    sold = keyed.select("order_id").distinct()
    unmatched = returns.join(sold, "order_id", "left_anti")
    return BronzeChanges(rows, rejected, unmatched, keyed, by_partition=True)


def _latest_flagged(keyed: DataFrame, flags: DataFrame, rank: Sequence[str], payload: Sequence[str],
                    key: Sequence[str] = KEY) -> DataFrame:
    """The latest row of each key with its order's flag; a task gets the rows of few months.

    Whole rows are shuffled once only, in the order they are stored in. A join would need them by order id, so each
    flag is sent as one more row of its key, which comes first there. With ``landed_ts`` before the other columns of
    ``key``, ``flags`` has it too, and a task gets the rows of few landings.
    """
    flag_rows = (keyed.select(*key).join(flags, [c for c in flags.columns if c != "return_flag"]).distinct()
                 .withColumn("_is_flag", F.lit(1)))
    rows = keyed.withColumn("_is_flag", F.lit(0)).unionByName(flag_rows, allowMissingColumns=True)
    # Order keys are never hot (one order is one product), so one sort of each key's rows suffices.
    by = ", ".join(key)
    ranking = ", ".join(f"`{c}` DESC NULLS LAST" for c in ["_is_flag", *rank, *payload])
    window = f"OVER (PARTITION BY {by} ORDER BY {ranking} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (rows.repartitionByRange(*key)
            .selectExpr(*key, *[f"`{c}`" for c in payload if c not in key], "_is_flag",
                        f"first_value(return_flag) {window} AS return_flag",
                        f"row_number() {window} - first_value(_is_flag) {window} AS _nth")
            .where("_is_flag = 0 AND _nth = 1").drop("_is_flag", "_nth"))


def flags_by_landing(returns: DataFrame) -> DataFrame:
    """One row per returned order: its flag in each landing that delivered a return of it."""
    flags = return_flags(returns.where(F.col("landed_ts").isNotNull()), by=("order_id", "landed_ts"))
    return flags.groupBy("order_id").agg(
        F.map_from_entries(F.collect_list(F.struct("landed_ts", "return_flag"))).alias("_flags"))


def landing_history(sales: DataFrame, returns: DataFrame, own_landing: bool) -> DataFrame:
    """Bronze rows after applying several landings in landing-time order, in one pass.

    Applying landings one by one leaves, per key, the values of the last
    landing holding it, with ``created_ts`` the first such landing and
    ``modified_ts`` the last. Taking the greatest ``(landed_ts, row)`` per key
    gives exactly that with one shuffle instead of one table rewrite per
    landing. With ``own_landing`` a return applies only to sales of its own
    landing, else every return delivered so far applies.
    """
    keyed = sales.where(F.col("order_id").isNotNull()).withColumns(order_period())
    # Joined on the order id alone, also for flags of each landing: the window below then needs no second shuffle.
    if own_landing:
        flagged = (keyed.join(flags_by_landing(returns), "order_id", "left")
                   .withColumn("return_flag", F.try_element_at("_flags", F.col("landed_ts"))).drop("_flags"))
    else:
        flagged = keyed.join(return_flags(returns), "order_id", "left")
    payload = [c for c in sales.columns if c != "order_id"] + ["return_flag"]
    # Order keys are never hot, so one window (one sort) picks the row and the first and last landing.
    per_key = Window.partitionBy(*KEY)
    ranked = per_key.orderBy(F.col("landed_ts").desc_nulls_last(),
                             *[F.col(c).desc_nulls_last() for c in payload])
    latest = (flagged.withColumns({"_first": F.row_number().over(ranked),
                                   "created_ts": F.min("landed_ts").over(per_key),
                                   "modified_ts": F.max("landed_ts").over(per_key)})
              .where(F.col("_first") == 1))
    return latest.select(*schemas.names(schemas.BRONZE_SALES))


def bronze_history(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Bronze after every landing, each flagged by the returns of its own landing."""
    return landing_history(sales, returns, own_landing=True)


def changes_by_landing(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """What each landing writes to Bronze: a row for each key and landing, all landings in one pass.

    A task gets the rows of few landings.
    """
    keyed = sales.where(F.col("order_id").isNotNull()).withColumns(order_period())
    latest = _latest_flagged(keyed, return_flags(returns, by=("landed_ts", "order_id")), [],
                             [c for c in sales.columns if c != "order_id"], key=("landed_ts", *KEY))
    landed = F.col("landed_ts")
    return latest.withColumns({"created_ts": landed, "modified_ts": landed}).select(*schemas.names(schemas.BRONZE_SALES))


def resolve_changes(changes: DataFrame) -> DataFrame:
    """Of several landings' changes the last one of each key, created when the first was."""
    per_key = Window.partitionBy(*KEY)
    return (changes.withColumns({"_last": F.row_number().over(per_key.orderBy(F.desc("modified_ts"))),
                                 "created_ts": F.min("created_ts").over(per_key)})
            .where("_last = 1").select(*schemas.names(schemas.BRONZE_SALES)))


def history_changes(sales: DataFrame, returns: DataFrame) -> BronzeChanges:
    """Several landings as one change set; every return delivered so far flags its order."""
    keyed = sales.where(F.col("order_id").isNotNull()).withColumns(order_period())
    rows = landing_history(sales, returns, own_landing=False)
    sold = keyed.select("order_id").distinct()
    return BronzeChanges(rows, sales.where(F.col("order_id").isNull()),
                         returns.join(sold, "order_id", "left_anti"), keyed)


@dataclass(frozen=True)
class BronzeTable(Table):
    """Bronze with a change log: reads include the landings that are applied but not merged yet.

    The log holds a folder of changes for each landing. A landing is applied, all of it at once, by publishing
    a small file with its name.
    """
    changes_at: str = ""

    def _applied(self, spark: SparkSession) -> list[int]:
        return [int(f) for f in storage.list_files(spark, f"{self.changes_at}/_applied") if f.isdigit()]

    def pending(self, spark: SparkSession) -> list[int]:
        """Landings (microseconds) that are applied but not merged."""
        merged = storage.list_files(spark, f"{self.changes_at}/_merged")
        return [t for t in self._applied(spark) if not merged or t > int(merged[-1])]

    def apply(self, spark: SparkSession, landing: int) -> None:
        storage.publish_text(spark, f"{self.changes_at}/_applied/{landing:020d}", "")

    def merged(self, spark: SparkSession, landing: int) -> None:
        """Note that the table holds all changes up to ``landing``."""
        storage.publish_text(spark, f"{self.changes_at}/_merged/{landing:020d}", "")

    def changes(self, spark: SparkSession, landings: Sequence[int]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*[f"{self.changes_at}/{LANDING}={t}" for t in landings])

    def read(self, spark: SparkSession, buckets=None) -> DataFrame:
        pending = self.pending(spark) if self.changes_at else []
        if not pending:
            return super().read(spark)
        # Changes that a merge has already written resolve to themselves.
        return resolve_changes(super().read(spark).unionByName(self.changes(spark, pending)))


def bronze_table(root: str) -> BronzeTable:
    # Sorted by load time inside each partition: a change set's rows share row groups.
    return BronzeTable("bronze_sales", f"{root}/bronze_sales", schemas.BRONZE_SALES, KEY, PARTITIONS,
                       cluster_by=("modified_ts",), changes_at=f"{root}/_changes")


def upsert_bronze(spark: SparkSession, table: Table, changes: BronzeChanges,
                  keep_created: bool = True, touched: list[tuple] | None = None,
                  applied: int | None = None) -> list[tuple]:
    """Merge a landing into Bronze, rewriting only the partitions it touches.

    A matched key takes every data column of the new delivery (NULLs
    included) and the new ``modified_ts``; ``created_ts`` is kept unless
    ``keep_created`` is False. ``touched`` may pass the change set's partitions
    when they are known already. Returns the partitions rewritten.

    A delivery older than what a key holds adds nothing to it but an earlier
    ``created_ts``. ``applied`` is the time (microseconds) under which the change set is
    applied: rows it writes are never marked as modified earlier, so the loads
    that follow see them.
    """
    if touched is None:
        touched = touched_partitions(changes.keyed_sales, PARTITIONS)
    return upsert_rows(spark, table, changes.rows, touched, keep_created, applied, changes.by_partition)


def upsert_rows(spark: SparkSession, table: Table, rows: DataFrame, touched: list[tuple],
                keep_created: bool = True, applied: int | None = None, by_partition: bool = False) -> list[tuple]:
    """``upsert_bronze`` for rows in Bronze's schema, one for each key, of the partitions ``touched``."""
    if not touched:
        return []
    if not table.exists(spark):
        # Rows laid out by month are written as they come: most are one delivery with one load time, which needs no
        # order of its own.
        (replace(table, cluster_by=()) if by_partition else table).overwrite_partitions(
            rows.withColumn("modified_ts", _not_before("modified_ts", applied)), by_partition=by_partition)
        return touched
    newer = "s__modified_ts >= t__modified_ts"
    update = {c: f"CASE WHEN {newer} THEN s__{c} ELSE t__{c} END" for c in REPLACED}
    seen = "s__modified_ts" if applied is None else f"greatest(s__modified_ts, timestamp_micros({applied}))"
    update["modified_ts"] = f"CASE WHEN {newer} THEN {seen} ELSE t__modified_ts END"
    update["created_ts"] = "least(s__created_ts, t__created_ts)" if keep_created else "s__created_ts"
    return upsert_partitioned(spark, table, rows, update, {"modified_ts": seen}, touched=touched)


def _not_before(column: str, micros: int | None) -> Column:
    return F.col(column) if micros is None else F.greatest(F.col(column), F.timestamp_micros(F.lit(micros)))
