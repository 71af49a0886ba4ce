"""Gold: the star schema maintained from Bronze's change set.

* ``order_return``: Bronze rows flagged exactly 'Yes', upserted on the Bronze
  key so a re-delivered return is not doubled.
* keyed dimensions (priority, ship mode, product): existing members keep their
  surrogate key and creation time and are touched when seen again; new
  members get dense keys above the largest issued, in byte order of the
  natural key. NULL never becomes a member.
* ``dim_customer``: type 1 upsert of name, segment and geography.
* ``dim_date``: rebuilt over every day from the first to the last order date.
* ``fact_sales``: Bronze rows whose product, ship mode and priority all
  resolve, with computed measures, upserted on the Bronze key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import calendar_parts
from starmart.functions.flags import is_returned
from starmart.operators.dedup import latest_per_key
from starmart.operators.incremental import ts_lit
from starmart.operators.keys import assign_dense_keys, max_key
from starmart.operators.merge import upsert_bucketed
from starmart.sources.tables import Table

# -- returned orders -------------------------------------------------------------------------


def order_return_rows(bronze: DataFrame) -> DataFrame:
    """Returned orders of a Bronze change set, with Bronze's audit times."""
    return bronze.where(is_returned("return_flag")).select(*schemas.names(schemas.ORDER_RETURN))


def order_return_update() -> dict:
    """A re-delivered return takes the new flag and load time; creation time is kept."""
    return {"return_flag": "s__return_flag", "modified_ts": "s__modified_ts"}

# -- keyed dimensions --------------------------------------------------------------------------


def new_members(target: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null natural keys of ``values`` that ``target`` lacks (byte equality)."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    candidates = values.select(*keys).where(present).distinct()
    return candidates.join(target.select(*keys), list(keys), "left_anti")


def touch_or_insert(target: DataFrame, values: DataFrame, keys: Sequence[str], id_col: str,
                    batch_ts) -> DataFrame:
    """Insert-or-touch merge of a keyed dimension.

    Every target row is kept with its key and ``created_ts``; its
    ``modified_ts`` becomes ``batch_ts`` if ``values`` holds its natural key.
    Each absent natural key becomes a new member with the next dense key.
    """
    keys = list(keys)
    stamp = ts_lit(batch_ts)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    seen = values.select(*keys).where(present).distinct().withColumn("_seen", F.lit(True))
    touched = (target.join(seen, keys, "left")
               .withColumn("modified_ts", F.when(F.col("_seen"), stamp).otherwise(F.col("modified_ts")))
               .select(*target.columns))
    fresh = new_members(target, values, keys)
    if fresh.isEmpty():
        return touched
    keyed = assign_dense_keys(fresh, keys, max_key(target, id_col), id_col)
    inserted = keyed.withColumns({"created_ts": stamp, "modified_ts": stamp}).select(*target.columns)
    return touched.unionByName(inserted)


# -- customers ---------------------------------------------------------------------------------


def customer_source(bronze: DataFrame) -> DataFrame:
    """Latest delivered attributes per customer: greatest order date, then order id.

    Bronze holds an order id once a month, so no two rows tie and no other column is needed.
    """
    rows = bronze.where(F.col("customer_id").isNotNull())
    return latest_per_key(rows, ["customer_id"], order_by=["order_date", "order_id"],
                          columns=schemas.CUSTOMER_ATTRIBUTES)


def upsert_customers(spark: SparkSession, table: Table, source: DataFrame, batch_ts) -> None:
    """Type 1: matched customers take the six attributes (NULLs included); no history."""
    stamp = ts_lit(batch_ts)
    update = {c: f"s__{c}" for c in schemas.CUSTOMER_ATTRIBUTES}
    update["modified_ts"] = stamp
    insert = {"created_ts": stamp, "modified_ts": stamp}
    upsert_bucketed(spark, table, source.select("customer_id", *schemas.CUSTOMER_ATTRIBUTES), update, insert)


# -- calendar ----------------------------------------------------------------------------------


def calendar(spark: SparkSession, lo, hi, include_end: bool = True) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` with calendar parts.

    Days are generated with ``spark.range`` so they spread over tasks.
    ``include_end=False`` leaves out ``hi``.
    """
    if lo is None or hi is None or hi < lo:
        return spark.createDataFrame([], schemas.DIM_DATE)
    days = (hi - lo).days + (1 if include_end else 0)
    dates = spark.range(days).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("business_date"))
    return dates.withColumns(calendar_parts("business_date")).select(*schemas.names(schemas.DIM_DATE))


# -- fact --------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Resolution:
    resolved: DataFrame    # Bronze rows with their three surrogate keys
    unresolved: DataFrame  # Bronze rows that miss at least one lookup, with which ones


def resolve_star_keys(bronze: DataFrame, product: DataFrame, ship_mode: DataFrame,
                      priority: DataFrame) -> Resolution:
    return split_by_keys(look_up_star_keys(bronze, product, ship_mode, priority))


def look_up_star_keys(bronze: DataFrame, product: DataFrame, ship_mode: DataFrame,
                      priority: DataFrame) -> DataFrame:
    """Look up product, ship-mode and priority keys by byte equality; NULL never matches.

    Each dimension is reduced to one key per natural key first, so a lookup
    can never multiply a sale. The dimensions are small relative to Bronze;
    the planner broadcasts them when their measured size allows.
    """
    pk = ["product_category", "product"]
    p = product.where(F.col("product_category").isNotNull() & F.col("product").isNotNull()) \
        .groupBy(*pk).agg(F.min("product_id").alias("product_id"))
    s = ship_mode.where(F.col("ship_mode").isNotNull()) \
        .groupBy("ship_mode").agg(F.min("ship_mode_id").cast("bigint").alias("ship_mode_id"))
    o = priority.where(F.col("order_priority").isNotNull()) \
        .groupBy("order_priority").agg(F.min("order_priority_id").alias("order_priority_id"))
    return bronze.join(p, pk, "left").join(s, "ship_mode", "left").join(o, "order_priority", "left")


def split_by_keys(looked: DataFrame) -> Resolution:
    """Rows that found all three keys, and the others."""
    ok = (F.col("product_id").isNotNull() & F.col("ship_mode_id").isNotNull()
          & F.col("order_priority_id").isNotNull())
    unresolved = looked.where(~ok).withColumns({
        "missing_product": F.col("product_id").isNull(),
        "missing_ship_mode": F.col("ship_mode_id").isNull(),
        "missing_priority": F.col("order_priority_id").isNull()})
    return Resolution(looked.where(ok), unresolved)


def fact_rows(resolved: DataFrame, batch_ts) -> DataFrame:
    """Fact measures: price is the unit price, sales = price x quantity (no discount)."""
    stamp = ts_lit(batch_ts)
    quantity = F.col("quantity").cast("float")
    return resolved.select(
        "order_id", F.col("sales").alias("price"), quantity.alias("quantity"),
        (F.col("sales") * quantity).cast("float").alias("sales"),
        "discount", "profit", "shipping_cost", "order_date", "shipping_date",
        "product_id", "order_priority_id", "ship_mode_id", "customer_id",
        "order_year", "order_month", stamp.alias("created_ts"), stamp.alias("modified_ts"))


def fact_update() -> dict:
    """A matched fact row takes every measure, date and key of the new row; creation time is kept."""
    return {c: f"s__{c}" for c in schemas.names(schemas.FACT_SALES)
            if c not in ("order_id", "order_year", "order_month", "created_ts")}
