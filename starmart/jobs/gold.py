"""Jobs that load or inspect the Gold star schema and its dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.measures import line_value
from starmart.jobs.common import DEFAULT_BATCH_TS, loaded_warehouse
from starmart.operators.dedup import latest_per_key, spread_by_key
from starmart.operators.incremental import FLOOR_DATE, FLOOR_TS, ts_lit
from starmart.operators.keys import assign_dense_keys, max_key
from starmart.plans import gold
from starmart.plans.bronze import bronze_changes
from starmart.plans.warehouse import Warehouse, build
from starmart.session import new_work_dir
from starmart.sources import landing
from starmart.sources.landing import Landing, StoredDimensions


def _warehouse(spark: SparkSession, data_dir: str, batch_ts) -> Warehouse:
    if batch_ts == DEFAULT_BATCH_TS:
        return loaded_warehouse(spark, data_dir)
    return build(spark, new_work_dir(spark, "warehouse"), data_dir, batch_ts)


def load_order_return(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _warehouse(spark, data_dir, batch_ts).read(spark, "order_return")


def load_dim_order_priority(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _warehouse(spark, data_dir, batch_ts).read(spark, "dim_order_priority")


def load_dim_ship_mode(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _warehouse(spark, data_dir, batch_ts).read(spark, "dim_ship_mode")


def load_dim_date(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _warehouse(spark, data_dir, batch_ts).read(spark, "dim_date")


def load_dim_customer(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _warehouse(spark, data_dir, batch_ts).read(spark, "dim_customer")


def load_dim_product(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _warehouse(spark, data_dir, batch_ts).read(spark, "dim_product")


def load_fact_sales(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _warehouse(spark, data_dir, batch_ts).read(spark, "fact_sales")


def load_star_batch(spark, data_dir, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    """Row counts of the eight tables after applying the landing under one batch time."""
    wh = _warehouse(spark, data_dir, batch_ts)
    return wh.row_counts_df(spark)


def bronze_partition_stats(spark, data_dir) -> DataFrame:
    """Rows, returned rows and the first and last order date per Bronze partition after the load."""
    return loaded_warehouse(spark, data_dir).partition_stats(spark)


def restart_interrupted_load(spark, data_dir, batch_ts=DEFAULT_BATCH_TS,
                             stop_after: str = "dim_date") -> DataFrame:
    """Stop a star load after ``stop_after``, then run the same batch again to finish it."""
    wh = Warehouse(new_work_dir(spark, "restart"))
    wh.seed(spark, StoredDimensions.from_dir(spark, data_dir))
    ld = Landing.from_dir(spark, data_dir)
    wh.load_batch(spark, ld, batch_ts, stop_after=stop_after)
    wh.load_batch(spark, ld, batch_ts)
    return wh.row_counts_df(spark)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = StoredDimensions.from_dir(spark, data_dir)
    parts = [df.agg(F.coalesce(F.max("modified_ts"), ts_lit(FLOOR_TS)).alias("high_water_mark"))
             .select(F.lit(name).alias("table_name"), "high_water_mark")
             for name, df in (("customer_dim", dims.customer), ("product_dim", dims.product),
                              ("ship_mode_dim", dims.ship_mode), ("priority_dim", dims.priority))]
    return reduce(DataFrame.unionByName, parts)


def max_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = StoredDimensions.from_dir(spark, data_dir)
    parts = [df.agg(F.coalesce(F.max(F.col(key).cast("bigint")), F.lit(0).cast("bigint")).alias("max_key"))
             .select(F.lit(name).alias("table_name"), "max_key")
             for name, df, key in (("product_dim", dims.product, "product_id"),
                                   ("ship_mode_dim", dims.ship_mode, "ship_mode_id"),
                                   ("priority_dim", dims.priority, "order_priority_id"))]
    return reduce(DataFrame.unionByName, parts)


def order_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    floor = F.lit(FLOOR_DATE)
    b = landing.sales_rows(spark, data_dir).agg(
        F.coalesce(F.min("order_date"), floor).alias("first_order_date"),
        F.coalesce(F.max("order_date"), floor).alias("last_order_date"))
    return b.withColumn("day_span", F.datediff("last_order_date", "first_order_date").cast("int"))


CUSTOMER_TUPLE = ["customer_id"] + schemas.CUSTOMER_ATTRIBUTES


def distinct_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.sales_rows(spark, data_dir).groupBy(*CUSTOMER_TUPLE).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"))


LABELS = ["ship_mode", "order_priority", "product_category", "segment", "region"]


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the low-cardinality labels, in one scan and one shuffle."""
    sales = landing.sales_rows(spark, data_dir)
    pairs = ", ".join(f"'{c}', {c}" for c in LABELS)
    long = sales.selectExpr(f"stack({len(LABELS)}, {pairs}) as (attribute, value)")
    return long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("row_count"))


def resolve_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = landing.sales_rows(spark, data_dir)
    dim = landing.product_dim(spark, data_dir).select("product_category", "product", "product_id")
    return (sales.join(dim, ["product_category", "product"], "inner")
            .select("order_id", "file_name", "landed_ts", "product_category", "product", "product_id"))


def resolve_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = StoredDimensions.from_dir(spark, data_dir)
    sales = landing.sales_rows(spark, data_dir)
    out = (sales.join(dims.product.select("product_category", "product", "product_id"),
                      ["product_category", "product"], "inner")
           .join(dims.ship_mode.select("ship_mode", F.col("ship_mode_id").cast("bigint")), "ship_mode", "inner")
           .join(dims.priority.select("order_priority", "order_priority_id"), "order_priority", "inner"))
    return out.select("order_id", "file_name", "landed_ts", "product_id", "ship_mode_id", "order_priority_id")


def assign_new_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys above the largest issued for pairs the product dimension lacks."""
    dim = landing.product_dim(spark, data_dir)
    fresh = gold.new_members(dim, landing.sales_rows(spark, data_dir), ["product_category", "product"])
    return assign_dense_keys(fresh, ["product_category", "product"], max_key(dim, "product_id"),
                             "product_id").select("product_category", "product", "product_id")


def latest_customer_rows(sales: DataFrame) -> DataFrame:
    """Per customer, the row landed last (then latest order date, order id, row)."""
    return latest_per_key(sales.where(F.col("customer_id").isNotNull()), ["customer_id"],
                          order_by=["landed_ts", "order_date", "order_id"])


def latest_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_customer_rows(landing.sales_rows(spark, data_dir)).select(*CUSTOMER_TUPLE, "landed_ts")


def customer_dim_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 1 changes a customer load would make against the stored dimension."""
    source = latest_customer_rows(landing.sales_rows(spark, data_dir)).select(*CUSTOMER_TUPLE)
    stored = landing.customer_dim(spark, data_dir).select(
        "customer_id", *[F.col(c).alias(f"old_{c}") for c in schemas.CUSTOMER_ATTRIBUTES],
        F.lit(True).alias("_stored"))
    joined = source.join(stored, "customer_id", "left")
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"old_{c}"))
                                          for c in schemas.CUSTOMER_ATTRIBUTES])
    change = F.when(F.col("_stored").isNull(), "insert").when(differs, "update")
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("customer_id", "change", "old_segment", F.col("segment").alias("new_segment"),
                    "old_city", F.col("city").alias("new_city"), "old_region",
                    F.col("region").alias("new_region"), F.col("customer_name").alias("new_customer_name")))


GEOGRAPHY = ["segment", "city", "state", "country", "region"]


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers delivered with more than one segment or address, with their latest values."""
    sales = landing.sales_rows(spark, data_dir).where(F.col("customer_id").isNotNull())
    others = [c for c in sales.columns if c not in ("customer_id", "landed_ts", "order_date", "order_id")]
    latest = F.max(F.struct("landed_ts", "order_date", "order_id", *others))
    per = spread_by_key(sales, ["customer_id"], GEOGRAPHY).groupBy("customer_id").agg(
        F.countDistinct(F.struct(*GEOGRAPHY)).alias("versions"), latest.alias("_l"))
    return per.where(F.col("versions") >= 2).select(
        "customer_id", "versions", *[F.col(f"_l.{c}").alias(c) for c in GEOGRAPHY],
        F.col("_l.landed_ts").alias("latest_landed_ts"))


def unresolved_fact_rows(spark: SparkSession, data_dir: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    """Bronze rows whose product, ship mode or priority the stored dimensions lack."""
    ld = Landing.from_dir(spark, data_dir)
    dims = StoredDimensions.from_dir(spark, data_dir)
    rows = bronze_changes(ld.sales, ld.returns, batch_ts).rows
    res = gold.resolve_star_keys(rows, dims.product, dims.ship_mode, dims.priority)
    return res.unresolved.select("order_year", "order_month", "order_id", "product_category", "product",
                                 "ship_mode", "order_priority", "missing_product", "missing_ship_mode",
                                 "missing_priority")


def reconcile_bronze_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Bronze partition: rows and value in Bronze and in the fact, and what the lookups dropped."""
    wh = loaded_warehouse(spark, data_dir)
    keys = ["order_year", "order_month"]
    b = wh.read(spark, "bronze_sales").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.sum(line_value()).alias("bronze_sales"))
    f = wh.read(spark, "fact_sales").groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum(F.col("sales").cast("double")).alias("fact_sales"))
    joined = b.join(f, [b[k].eqNullSafe(f[f"_{k}"]) for k in keys], "left")
    fact_rows = F.coalesce("fact_rows", F.lit(0).cast("bigint"))
    return joined.select(*keys, "bronze_rows", fact_rows.alias("fact_rows"),
                         (F.col("bronze_rows") - fact_rows).alias("dropped_rows"), "bronze_sales", "fact_sales")


def dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per relationship whose key is NULL or finds no dimension row.

    Rows are counted per key before the anti join, so a key that many rows share weighs as one.
    """
    wh = loaded_warehouse(spark, data_dir)
    fact = wh.read(spark, "fact_sales")

    def orphans(name, left, key, dim, dim_key):
        right = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        missing = counts.join(right, counts[key] == right["_k"], "left_anti")
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows")).select(
            F.lit(name).alias("relationship"), "orphan_rows")

    parts = [
        orphans("calendar", fact, "order_date", wh.read(spark, "dim_date"), "business_date"),
        orphans("customer", fact, "customer_id", wh.read(spark, "dim_customer"), "customer_id"),
        orphans("product", fact, "product_id", wh.read(spark, "dim_product"), "product_id"),
        orphans("ship_mode", fact, "ship_mode_id", wh.read(spark, "dim_ship_mode"), "ship_mode_id"),
        orphans("priority", fact, "order_priority_id", wh.read(spark, "dim_order_priority"),
                "order_priority_id"),
        orphans("return", wh.read(spark, "order_return"), "order_id", fact, "order_id"),
    ]
    return reduce(DataFrame.unionByName, parts)
