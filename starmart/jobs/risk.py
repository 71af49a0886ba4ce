"""Return risk scores for open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import risk
from starmart.session import new_work_dir
from starmart.sources import landing

# Days after which an order's returns are taken to have landed.
HORIZON_DAYS = 56


def return_risk_scores(spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Open orders with their modelled chance of being returned, trained on older orders.

    Fitting reads its rows many times, so the orders and the training rows are stored once, with only the columns in use.
    """
    work = new_work_dir(spark, "risk")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    orders = stored(risk.latest_orders(landing.sales_rows(spark, data_dir)).select(
        "order_id", "order_date", "shipping_date", "customer_id", *risk.CATEGORICAL, "discount", "quantity", "sales"), "orders")
    data = risk.split_by_horizon(orders, landing.return_rows(spark, data_dir), horizon_days)
    model = risk.fit(stored(data.training.select("label", *risk.CATEGORICAL, *risk.NUMERIC), "training"))
    return risk.score(model, data.open_orders).select(
        "order_id", "order_date", "customer_id", "product_category", "ship_mode", "return_probability")
