"""Column expressions for the star's measures and for money in cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six summable columns of the sales fact, in fact order.
FACT_MEASURES = ["price", "quantity", "sales", "discount", "profit", "shipping_cost"]

# Calendar parts are attributes of the star, never measures.
NOT_MEASURES = {"order_year", "order_month", "business_year", "business_month",
                "business_quarter", "business_week"}


def widened_sum(column: str) -> Column:
    """Sum of a float column widened to double; NULL when every value is NULL."""
    return F.sum(F.col(column).cast("double"))


def measure_aggs(measures: list[str] | None = None, count_name: str = "order_count") -> list[Column]:
    """``order_count`` followed by ``<measure>_sum`` for each fact measure."""
    measures = FACT_MEASURES if measures is None else measures
    refused = [m for m in measures if m in NOT_MEASURES or m not in FACT_MEASURES]
    if refused:
        raise ValueError(f"not summable fact measures: {refused}")
    return [F.count(F.lit(1)).alias(count_name)] + [widened_sum(m).alias(f"{m}_sum") for m in measures]


def cents(column: str | Column) -> Column:
    """A money value in whole cents: widened to double, times 100, half away from zero."""
    c = F.col(column) if isinstance(column, str) else column
    return F.round(c.cast("double") * F.lit(100.0)).cast("bigint")


def line_value(sales: str = "sales", quantity: str = "quantity") -> Column:
    """Unit price times quantity, both widened to double."""
    return F.col(sales).cast("double") * F.col(quantity).cast("double")
