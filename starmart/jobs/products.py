"""What the sales history says about products: which are bought by the same customers, and what will be ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start
from starmart.jobs.common import loaded_star
from starmart.operators.dedup import latest_per_key
from starmart.operators.incremental import UTC, ts_lit
from starmart.operators.overlap import shared_members
from starmart.sources import landing


def similar_by_buyers(fact: DataFrame, keep: int = 5) -> DataFrame:
    """For each product the ``keep`` others whose buyers overlap most with its own.

    Similarity is the number of customers who bought both, divided by those who bought either.
    """
    bought = fact.select("product_id", "customer_id").dropna()
    buyers = bought.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = shared_members(bought, "product_id", "customer_id")
    for column in ("item", "other"):
        pairs = pairs.join(buyers.select(F.col("product_id").alias(column), F.col("buyers").alias(f"{column}_buyers")), column)
    either = F.col("item_buyers") + F.col("other_buyers") - F.col("shared")
    scored = pairs.withColumn("similarity", F.col("shared") / either)
    both = scored.select("shared", "similarity", F.explode(F.array(
        F.struct(F.col("item").alias("product_id"), F.col("other").alias("other_product_id")),
        F.struct(F.col("other").alias("product_id"), F.col("item").alias("other_product_id")))).alias("pair"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return (both.select("pair.*", F.col("shared").alias("shared_customers"), "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations: for each product, the five that share most of its customers."""
    star = loaded_star(spark, data_dir)
    names = star.dim_product.select("product_id", "product")
    others = names.select(F.col("product_id").alias("other_product_id"), F.col("product").alias("other_product"))
    return (similar_by_buyers(star.fact).join(names, "product_id", "left").join(others, "other_product_id", "left")
            .select("product_id", "rank", "product", "other_product_id", "other_product", "shared_customers", "similarity"))


def expected_demand(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected units of each product known at ``cutoff`` for its month and the two after it.

    A product's level is its monthly mean over twelve months; the month before the cutoff is left out, as many of its
    orders have not landed by then. The level is carried forward by half the yearly growth of all products together:
    growth rarely lasts in full. Most products sell too little for a season of their own.
    """
    known = sales.where(F.col("order_id").isNotNull()
                        & (F.col("landed_ts") < ts_lit(dt.datetime(cutoff.year, cutoff.month, 1, tzinfo=UTC))))
    names = ["product_category", "product"]
    orders = latest_per_key(known, ["order_id"], order_by=["landed_ts", "order_date"], hot_keys=False)
    start = F.lit(cutoff.replace(day=1))
    # Whole months between an order's month and the cutoff's: 2 to 13 are the last year, 14 to 25 the one before.
    age = F.months_between(start, month_start(F.col("order_date")))
    units = orders.groupBy(*names).agg(F.sum(F.when(age.between(2, 13), F.col("quantity"))).alias("last_year"),
                                       F.sum(F.when(age.between(14, 25), F.col("quantity"))).alias("year_before"))
    last, before = units.agg(F.sum("last_year"), F.sum("year_before")).first()
    growth = min(max(last / before, 0.5), 2.0) if last and before and last > 0 and before > 0 else 1.0
    # From the middle of the twelve months to the cutoff's month it is seven and a half months.
    ahead = F.pow(F.lit(growth), (F.col("month") + 7.5) / 24)
    products = known.select(*names).dropna().distinct().join(units, names, "left")
    return products.withColumn("month", F.explode(F.array(*map(F.lit, range(3))))).select(
        *names, F.add_months(start, F.col("month")).alias("order_month"),
        (F.greatest(F.coalesce("last_year", F.lit(0)), F.lit(0)) / 12 * ahead).alias("forecast_units"))


def forecast_product_demand(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Units to stock of each product for three months from ``cutoff``, the first day of a month."""
    return expected_demand(landing.sales_rows(spark, data_dir), cutoff)
