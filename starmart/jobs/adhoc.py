"""Any SQL over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import loaded_warehouse

# Products that sold less than half as much in a calendar quarter as in the one before.
HALVED_SALES = """
WITH quarterly AS (
  SELECT p.product_category, p.product, d.business_year, d.business_quarter,
         sum(CAST(f.sales AS double)) AS sales_sum
  FROM fact_sales f
  JOIN dim_date d ON d.business_date = f.order_date
  JOIN dim_product p ON p.product_id = f.product_id
  GROUP BY ALL
)
SELECT now.*, before.sales_sum AS previous_sum
FROM quarterly now
JOIN quarterly before
  ON before.product_category <=> now.product_category AND before.product <=> now.product
 AND before.business_year * 4 + before.business_quarter + 1 = now.business_year * 4 + now.business_quarter
WHERE now.sales_sum < before.sales_sum / 2
"""


def query_warehouse_in_sql(spark: SparkSession, data_dir: str, text: str = HALVED_SALES) -> DataFrame:
    """The answer to ``text``, which may name any of the warehouse's eight tables."""
    loaded_warehouse(spark, data_dir).register_views(spark)
    return spark.sql(text)
