"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_period(date_col: str = "order_date") -> dict[str, Column]:
    """Year and month of a date; NULL for a NULL date."""
    d = F.col(date_col)
    return {"order_year": F.year(d).cast("int"), "order_month": F.month(d).cast("int")}


def calendar_parts(date_col: str = "business_date") -> dict[str, Column]:
    """Calendar year, month, quarter and ISO 8601 week.

    The ISO week sits beside the calendar (not the ISO) year, so 2021-01-01 is
    year 2021, week 53.
    """
    d = F.col(date_col)
    return {
        "business_year": F.year(d).cast("int"),
        "business_month": F.month(d).cast("int"),
        "business_quarter": F.quarter(d).cast("int"),
        "business_week": F.weekofyear(d).cast("int"),
    }


def week_start(date_col: str) -> Column:
    """The Monday on or before a date (pure date arithmetic, no time zone involved)."""
    d = F.col(date_col)
    # dayofweek: Sunday 1 ... Saturday 7, so Monday is 0 days back and Sunday 6.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
