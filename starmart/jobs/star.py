"""Star-schema reports over the loaded sales fact and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import cents
from starmart.jobs.common import loaded_star
from starmart.plans.star import Star, returned_orders, star_query


def _by(spark: SparkSession, data_dir: str, *by: str, **kw) -> DataFrame:
    return star_query(loaded_star(spark, data_dir), list(by), **kw)


def sales_totals(spark, data_dir):
    return _by(spark, data_dir)


def sales_by_year(spark, data_dir):
    return _by(spark, data_dir, "order_year")


def sales_by_month(spark, data_dir):
    return _by(spark, data_dir, "order_year", "order_month")


def sales_by_quarter(spark, data_dir):
    return _by(spark, data_dir, "order_year", "order_quarter")


def sales_by_iso_week(spark, data_dir):
    return _by(spark, data_dir, "order_year", "iso_week")


def sales_by_day(spark, data_dir):
    return _by(spark, data_dir, "order_date")


def sales_by_priority(spark, data_dir):
    return _by(spark, data_dir, "order_priority")


def sales_by_customer_geography(spark, data_dir):
    return _by(spark, data_dir, "region", "country", "state", "city")


def sales_by_segment(spark, data_dir):
    return _by(spark, data_dir, "segment")


def sales_by_return_flag(spark, data_dir):
    return _by(spark, data_dir, "returned")


def sales_by_product(spark, data_dir):
    return _by(spark, data_dir, "product_id", "product_category", "product")


def sales_by_category(spark, data_dir):
    return _by(spark, data_dir, "product_category")


def sales_by_ship_mode(spark, data_dir):
    return _by(spark, data_dir, "ship_mode")


def star_slice(spark, data_dir, segments=("Corporate",), years=(2023, 2024)):
    """Region by ship mode, for customers currently in ``segments`` and orders in ``years``."""
    return _by(spark, data_dir, "region", "ship_mode",
               filters={"segment": list(segments), "order_year": list(years)})


def _returned_count():
    return (F.sum(F.col("returned").cast("bigint")), "sum")


def sales_by_year_region_category(spark, data_dir):
    """Orders, returned orders, and sales and profit in whole cents (rounded per row)."""
    return _by(spark, data_dir, "order_year", "region", "product_category", measures=[],
               flag_returns=True, extra={
                   "returned_orders": _returned_count(),
                   "sales_cents": (F.sum(cents("sales")), "sum"),
                   "profit_cents": (F.sum(cents("profit")), "sum")})


def _return_rate(spark, data_dir, *by):
    out = _by(spark, data_dir, *by, measures=[], count_name="orders", flag_returns=True,
              extra={"returned_orders": _returned_count()})
    return out.withColumn("return_rate", F.col("returned_orders").cast("double") / F.col("orders"))


def return_rate_by_category(spark, data_dir):
    return _return_rate(spark, data_dir, "product_category")


def return_rate_by_ship_mode(spark, data_dir):
    return _return_rate(spark, data_dir, "ship_mode", "order_priority")


def returns_by_month(spark, data_dir):
    """Returned orders per order month, and the fact sales of those found in the fact."""
    star = loaded_star(spark, data_dir)
    keys = ["order_year", "order_month", "order_id"]
    fact = star.fact.select(*[F.col(k).alias(f"_f_{k}") for k in keys], F.col("sales").alias("_sales"))
    joined = star.order_return.join(
        fact, [star.order_return[k].eqNullSafe(fact[f"_f_{k}"]) for k in keys], "left")
    return joined.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("returned_orders"),
        F.count("_f_order_id").alias("in_fact"),
        F.sum(F.col("_sales").cast("double")).alias("returned_sales"))


def top_customers_by_sales(spark, data_dir, n: int = 100):
    """The ``n`` customers with the largest fact sales (a distributed top-n)."""
    star = loaded_star(spark, data_dir)
    per = (star.fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.sum(F.col("sales").cast("double")).alias("sales_sum"),
                F.count(F.lit(1)).alias("order_count")))
    order = [F.col("sales_sum").desc_nulls_last(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(n)
    names = star.dim_customer.select("customer_id", "customer_name", "segment")
    # ``top`` holds at most n rows, so ranking it in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(names, "customer_id", "left")
            .select("rank", "customer_id", "customer_name", "segment", "order_count", "sales_sum"))


def top_products_by_profit(spark, data_dir, n: int = 5):
    """The ``n`` most profitable products within each category."""
    star = loaded_star(spark, data_dir)
    per = star.fact.groupBy("product_id").agg(F.sum(F.col("profit").cast("double")).alias("profit_sum"))
    named = per.join(star.dim_product.select("product_id", "product_category", "product"), "product_id", "left")
    # One row per product here, so a category's window holds its products, not its sales.
    w = Window.partitionBy("product_category").orderBy(F.col("profit_sum").desc_nulls_last(),
                                                       F.col("product_id").asc())
    return (named.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("product_category", "rank", "product_id", "product", "profit_sum"))


def _monthly(star: Star) -> DataFrame:
    return star_query(star, ["order_year", "order_month"], measures=["sales"]).where(
        F.col("order_year").isNotNull())


def monthly_sales_running_total(spark, data_dir):
    months = _monthly(loaded_star(spark, data_dir))
    w = (Window.partitionBy("order_year").orderBy("order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select("order_year", "order_month", "sales_sum",
                         F.sum("sales_sum").over(w).alias("ytd_sales"))


def year_over_year_by_region(spark, data_dir):
    """Yearly sales per current customer region with the prior year's sales and the growth."""
    star = loaded_star(spark, data_dir)
    dated = Star(star.fact.where(F.col("order_date").isNotNull()), *[
        getattr(star, f) for f in ("dim_date", "dim_customer", "dim_product", "dim_ship_mode",
                                   "dim_order_priority", "order_return")])
    yearly = star_query(dated, ["region", "order_year"], measures=["sales"]).select(
        "region", "order_year", "sales_sum")
    prior = yearly.select(F.col("region").alias("_r"), (F.col("order_year") + 1).alias("_y"),
                          F.col("sales_sum").alias("prior_sales"))
    joined = yearly.join(prior, yearly["region"].eqNullSafe(prior["_r"])
                         & (yearly["order_year"] == prior["_y"]), "left")
    growth = F.when(F.col("prior_sales").isNull() | (F.col("prior_sales") == 0), F.lit(None)) \
        .otherwise((F.col("sales_sum") - F.col("prior_sales")) / F.col("prior_sales"))
    return joined.select("region", "order_year", "sales_sum", "prior_sales", growth.alias("growth"))


def customer_first_last_order(spark, data_dir):
    star = loaded_star(spark, data_dir)
    per = star.fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.col("sales").cast("double")).alias("sales_sum"))
    return per.select("customer_id", "orders", "first_order_date", "last_order_date",
                      F.datediff("last_order_date", "first_order_date").cast("int").alias("active_days"),
                      "sales_sum")


def new_customers_by_month(spark, data_dir):
    star = loaded_star(spark, data_dir)
    first = (star.fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("_first")))
    months = first.groupBy(F.year("_first").cast("int").alias("first_year"),
                           F.month("_first").cast("int").alias("first_month")) \
        .agg(F.count(F.lit(1)).alias("new_customers"))
    # One row per month: a running total over them is bounded by the calendar, not the data.
    w = Window.orderBy("first_year", "first_month").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    return months.withColumn("cumulative_customers", F.sum("new_customers").over(w).cast("bigint"))


def shipping_delay_by_mode(spark, data_dir):
    """Days from order to shipment per ship mode, counting shipments dated before their order."""
    star = loaded_star(spark, data_dir)
    delay = F.datediff("shipping_date", "order_date")
    dated = Star(star.fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
                 .withColumn("_delay", delay), *[
                     getattr(star, f) for f in ("dim_date", "dim_customer", "dim_product", "dim_ship_mode",
                                                "dim_order_priority", "order_return")])
    out = star_query(dated, ["ship_mode"], measures=[], count_name="rows", extra={
        "_delay_sum": (F.sum(F.col("_delay").cast("bigint")), "sum"),
        "max_days": (F.max("_delay"), "max"),
        "negative_rows": (F.sum((F.col("_delay") < 0).cast("bigint")), "sum")})
    return out.select("ship_mode", "rows", (F.col("_delay_sum") / F.col("rows")).alias("avg_days"),
                      F.col("max_days").cast("int").alias("max_days"), "negative_rows")


def discount_band_profit(spark, data_dir):
    out = _by(spark, data_dir, "discount", measures=["sales", "profit"], count_name="orders")
    margin = F.when(F.col("sales_sum").isNull() | F.col("profit_sum").isNull() | (F.col("sales_sum") == 0),
                    F.lit(None)).otherwise(F.col("profit_sum") / F.col("sales_sum"))
    return out.withColumn("margin", margin)


def returned_order_totals(spark, data_dir):
    """Fact measures of returned orders only: the returns relationship used as a filter (semi join)."""
    star = loaded_star(spark, data_dir)
    fact = star.fact.join(returned_orders(star), "order_id", "left_semi")
    return star_query(Star(fact, *[getattr(star, f) for f in (
        "dim_date", "dim_customer", "dim_product", "dim_ship_mode", "dim_order_priority",
        "order_return")]), [])
