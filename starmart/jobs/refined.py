"""The refined sales between Bronze and Gold, and what later deliveries change in months already closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.calendar import month_start
from starmart.functions.measures import line_value
from starmart.operators.dedup import latest_per_key
from starmart.session import new_work_dir
from starmart.sources import landing
from starmart.sources.tables import Table

# Labels that come in several spellings, and the texts that are only trimmed.
LABELS = ["ship_mode", "product_category", "order_priority", "segment", "region"]
TEXTS = ["aging", "product", "customer_name", "city", "state", "country"]
REFINED_SALES = T.StructType([*schemas.SALES_CSV.fields, T.StructField("returned", T.BooleanType())])


def trimmed(text: str) -> Column:
    """``text`` without outer white space; null if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n")), F.lit(""))


def label_spellings(sales: DataFrame) -> DataFrame:
    """One spelling for each label (attribute, folded): the one most rows have, ties to the first in byte order."""
    pairs = ", ".join(f"'{c}', {c}" for c in LABELS)
    spelled = (sales.selectExpr(f"stack({len(LABELS)}, {pairs}) AS (attribute, value)")
               .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("row_count"))
               .withColumn("value", trimmed("value")).where("value is not null")
               .groupBy("attribute", "value").agg(F.sum("row_count").alias("row_count")))
    return spelled.groupBy("attribute", F.lower("value").alias("folded")).agg(
        F.min(F.struct(-F.col("row_count"), "value"))["value"].alias("spelling"))


def refine_sales(sales: DataFrame, returns: DataFrame, spellings: DataFrame) -> DataFrame:
    """One clean row for each order: its latest version, uniform labels, and whether it was ever returned.

    A return counts however late it comes; its flag is ``yes`` in any case. ``spellings`` are those of ``label_spellings``,
    best read from a stored table: the planner then knows how small they are and needn't shuffle sales by label.
    """
    latest = latest_per_key(sales.where("order_id is not null"), ["order_id"], order_by=["landed_ts", "order_date"],
                            hot_keys=False)
    out = latest.withColumns({c: trimmed(c) for c in [*TEXTS, *LABELS]})
    for label in LABELS:
        # Labels are few next to sales: the planner sends them to every task if their measured size allows.
        own = spellings.where(F.col("attribute") == label).select(F.col("folded").alias("_folded"), "spelling")
        out = (out.join(own, F.lower(label) == F.col("_folded"), "left").withColumn(label, F.col("spelling"))
               .drop("_folded", "spelling"))
    back = (returns.where(F.lower(trimmed("return_flag")) == "yes").select("order_id").distinct()
            .withColumn("_back", F.lit(True)))
    return (out.join(back, "order_id", "left").withColumn("returned", F.coalesce("_back", F.lit(False)))
            .select(*schemas.SALES_COLUMNS, "returned"))


def build_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the refined sales; rows without an order id are set aside beside them."""
    root = new_work_dir(spark, "refined")
    sales = landing.sales_rows(spark, data_dir)
    sales.where("order_id is null").write.parquet(f"{root}/_reports/rejected_sales")
    table = Table("refined_sales", f"{root}/refined_sales", REFINED_SALES, ("order_id",))
    label_spellings(sales).write.parquet(f"{root}/label_spellings")
    spellings = spark.read.parquet(f"{root}/label_spellings")
    table.overwrite(spark, refine_sales(sales, landing.return_rows(spark, data_dir), spellings))
    return table.read(spark)


def month_close_restatements(spark: SparkSession, data_dir: str, grace_days: int = 7) -> DataFrame:
    """Each month's orders and sales as known when its books closed, and as known now.

    A month closes ``grace_days`` days into the next one. A version of an order is known from its landing to the
    next landing with the order, so each version tells by itself whether its own month's
    close fell into that time. All months are answered in one pass.
    """
    sales = landing.sales_rows(spark, data_dir).where("order_id is not null")
    versions = latest_per_key(sales, ["order_id", "landed_ts"], order_by=["order_date"], hot_keys=False)
    month = month_start(F.col("order_date"))
    close = F.timestamp_seconds(F.unix_date(F.date_add(F.add_months(month, 1), grace_days)).cast("long") * 86_400)
    following = F.lead("landed_ts").over(Window.partitionBy("order_id").orderBy("landed_ts"))
    known = versions.select("order_id", month.alias("order_month"), line_value().alias("value"),
                            ((F.col("landed_ts") < close) & (following.isNull() | (following >= close))).alias("first"),
                            following.isNull().alias("last"))
    # An order has one version at most in either view of a month.
    both = known.where("order_month is not null and (first or last)").groupBy("order_id", "order_month").agg(*[
        expr for view in ("first", "last") for expr in (
            F.bool_or(view).alias(view), F.max(F.when(F.col(view), F.col("value"))).alias(f"{view}_value"))])
    return both.groupBy("order_month").agg(
        F.count_if("first").alias("first_orders"), F.count_if("last").alias("last_orders"),
        F.sum("first_value").alias("first_sales"), F.sum("last_value").alias("last_sales"),
        F.count_if(F.expr("last and not first")).alias("added_orders"),
        F.count_if(F.expr("first and not last")).alias("removed_orders"),
        F.count_if(F.expr("first and last and not (first_value <=> last_value)")).alias("changed_orders"))
