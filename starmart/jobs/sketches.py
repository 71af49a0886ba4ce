"""Approximate aggregates over the landed sales rows.

Both sketches merge map-side (HyperLogLog++ registers and quantile
summaries), so a hot month or a dominant category never gathers its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import order_period
from starmart.functions.measures import line_value
from starmart.sources import landing

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = landing.sales_rows(spark, data_dir).where(F.col("order_date").isNotNull())
    return sales.withColumns(order_period()).groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("rows"))


def approx_sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = landing.sales_rows(spark, data_dir).where(
        F.col("sales").isNotNull() & F.col("quantity").isNotNull() & F.col("product_category").isNotNull())
    q = F.percentile_approx(line_value(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = sales.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("product_category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
