"""Reports and tables about customers over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.calendar import month_start
from starmart.jobs.common import DEFAULT_BATCH_TS, loaded_star
from starmart.operators.dedup import latest_per_key
from starmart.plans.erasure import erase_customers as erase
from starmart.plans.warehouse import STEPS, build
from starmart.session import new_work_dir
from starmart.sources import landing
from starmart.sources.tables import Table

CUSTOMER_HISTORY = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("version", T.IntegerType()),
    *(T.StructField(c, T.StringType()) for c in schemas.CUSTOMER_ATTRIBUTES),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType())])


def customer_versions(sales: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with its period of validity.

    A landing's row for a customer is the one with the latest order. Successive landings with equal
    attributes are one version; landings without the customer do not end it. Sales are reduced to a row for each
    customer and landing first, so a busy customer brings no more rows than there are landings.
    """
    known = latest_per_key(sales.where("customer_id is not null"), ["customer_id", "landed_ts"],
                           order_by=["order_date", "order_id"])
    attributes = F.struct(*schemas.CUSTOMER_ATTRIBUTES)
    in_time = Window.partitionBy("customer_id").orderBy("landed_ts")
    changed = (known.select("customer_id", "landed_ts", attributes.alias("_now"))
               .withColumn("_before", F.lag("_now").over(in_time)).where("not (_now <=> _before)"))
    until = F.lead("landed_ts").over(in_time)
    return changed.select("customer_id", F.row_number().over(in_time).alias("version"), "_now.*",
                          F.col("landed_ts").alias("valid_from"), until.alias("valid_to"),
                          until.isNull().alias("is_current"))


def load_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    table = Table("customer_history", f"{new_work_dir(spark, 'history')}/customer_history", CUSTOMER_HISTORY,
                  ("customer_id", "version"))
    table.overwrite(spark, customer_versions(landing.sales_rows(spark, data_dir)))
    return table.read(spark)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-order month that still order in later months, and what they spend."""
    fact = loaded_star(spark, data_dir).fact.where("customer_id is not null and order_date is not null")
    # A row for each customer and month: none brings more rows than there are months.
    active = fact.groupBy("customer_id", month_start(F.col("order_date")).alias("month")).agg(
        F.sum(F.col("sales").cast("double")).alias("sales_sum"))
    dated = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    per_month = dated.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales_sum").alias("sales_sum"))
    # Everyone in a cohort orders in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "sales_sum")


GROUPED_BY = ["segment", "region", "country", "state", "city"]


def published_groups(customers: DataFrame, k: int) -> DataFrame:
    """Groups of at least ``k`` customers in the finest detail that allows, coarser ones for the rest.

    ``customers`` has the columns of ``GROUPED_BY``, orders and sales_sum, a row for each customer. Customers in a
    group that is too small are grouped again with those of other such groups, without its last column.
    """
    totals = [F.sum("customers").alias("customers"), F.sum("orders").alias("orders"), F.sum("sales_sum").alias("sales_sum")]
    rest, out = customers.withColumn("customers", F.lit(1).cast("long")), None
    for detail in range(len(GROUPED_BY), -1, -1):
        groups = rest.groupBy(*GROUPED_BY[:detail]).agg(*totals)
        missing = {c: F.lit(None).cast("string") for c in GROUPED_BY[detail:]}
        large = groups.where(F.col("customers") >= k).withColumn("detail", F.lit(detail))
        large = (large.withColumns(missing) if missing else large).select("detail", *GROUPED_BY, "customers", "orders",
                                                                          "sales_sum")
        out = large if out is None else out.unionByName(large)
        rest = groups.where(F.col("customers") < k)
    return out


def publish_customer_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Customer sales for analysts, in rows that each describe ``k`` customers at least."""
    star = loaded_star(spark, data_dir)
    bought = star.fact.where("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("sales").cast("double")).alias("sales_sum"))
    return published_groups(bought.join(star.dim_customer.select("customer_id", *GROUPED_BY), "customer_id", "left"), k)


def erase_customers(spark: SparkSession, data_dir: str, ids: Sequence[str] = ("C000-000001",)) -> DataFrame:
    """Erase the customers ``ids`` from a loaded warehouse; returns what that changed in each table."""
    wh = build(spark, new_work_dir(spark, "erasure"), data_dir, DEFAULT_BATCH_TS)
    erased, _ = erase(spark, wh, ids)
    counts = wh.row_counts(spark)
    total = wh.read(spark, "fact_sales").agg(F.sum(F.col("sales").cast("double"))).first()[0]
    return spark.createDataFrame(
        [(name, counts[name], erased[name], total if name == "fact_sales" else None) for name in STEPS],
        "table_name string, row_count long, erased_rows long, sales_sum double")
