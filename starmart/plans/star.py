"""Star queries: fact measures grouped and filtered by dimension attributes.

The star has six relationships, all with the fact on the many side:
calendar (order_date to business_date), customer, product, ship mode and
priority (by key), and returns (order_id). Dimension attributes are reached by
left joins, so a fact row without a dimension row lands in the NULL group and
grouping never changes the totals.

Aggregation is pushed below the joins: the fact is first summed per foreign
key combination (combined map-side, so a customer holding a tenth of all
rows arrives as a handful of partial rows), the much smaller result is joined
to the dimensions, and the partial sums are summed again per requested
group. Counts and sums re-aggregate exactly; sums of all-NULL groups stay
NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import FACT_MEASURES, NOT_MEASURES


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_ship_mode: DataFrame
    dim_order_priority: DataFrame
    order_return: DataFrame

    @staticmethod
    def from_warehouse(spark: SparkSession, wh) -> "Star":
        return Star(*(wh.read(spark, n) for n in ("fact_sales", "dim_date", "dim_customer", "dim_product",
                                                  "dim_ship_mode", "dim_order_priority", "order_return")))


@dataclass(frozen=True)
class Relationship:
    fact_key: str
    dim_key: str
    attributes: dict  # attribute name -> dimension column


RELATIONSHIPS = {
    "calendar": Relationship("order_date", "business_date", {
        "order_year": "business_year", "order_month": "business_month",
        "order_quarter": "business_quarter", "iso_week": "business_week"}),
    "customer": Relationship("customer_id", "customer_id", {
        c: c for c in ("customer_name", "segment", "city", "state", "country", "region")}),
    "product": Relationship("product_id", "product_id", {"product_category": "product_category",
                                                         "product": "product"}),
    "ship_mode": Relationship("ship_mode_id", "ship_mode_id", {"ship_mode": "ship_mode"}),
    "priority": Relationship("order_priority_id", "order_priority_id",
                             {"order_priority": "order_priority"}),
}
# Calendar attributes by which the fact is partitioned: filters on them choose its folders.
PARTITION_ATTRIBUTES = ("order_year", "order_month")
# Attributes held by the fact itself.
FACT_ATTRIBUTES = {"order_date", "order_id", "customer_id", "product_id", "ship_mode_id",
                   "order_priority_id", "discount", "returned"}


def _dimension(star: Star, name: str) -> DataFrame:
    return {"calendar": star.dim_date, "customer": star.dim_customer, "product": star.dim_product,
            "ship_mode": star.dim_ship_mode, "priority": star.dim_order_priority}[name]


def returned_orders(star: Star) -> DataFrame:
    """Distinct order ids of the returns table (the 'one' side of the returns relationship)."""
    return star.order_return.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def with_returned(fact: DataFrame, star: Star) -> DataFrame:
    """Add ``returned``: whether the order appears in the returns table (any month)."""
    flags = returned_orders(star).withColumn("_ret", F.lit(True))
    return (fact.join(flags, "order_id", "left")
            .withColumn("returned", F.coalesce(F.col("_ret"), F.lit(False))).drop("_ret"))


def labelled_fact(star: Star) -> DataFrame:
    """Each fact row with its dimensions' attributes, and whether the returns table holds its key.

    A row whose key finds no dimension row has nulls there.
    """
    out = star.fact
    for dim, key, wanted in ((star.dim_date, "order_date", "business_date"), (star.dim_product, "product_id", "product_id"),
                             (star.dim_ship_mode, "ship_mode_id", "ship_mode_id"),
                             (star.dim_order_priority, "order_priority_id", "order_priority_id"),
                             (star.dim_customer, "customer_id", "customer_id")):
        side = dim.drop("created_ts", "modified_ts").withColumnRenamed(wanted, "_key")
        out = out.join(side, F.col(key) == F.col("_key"), "left").drop("_key")
    keys = ["order_year", "order_month", "order_id"]
    back = star.order_return.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct().withColumn("_back", F.lit(True))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (out.join(back, same, "left").withColumn("returned", F.coalesce("_back", F.lit(False)))
            .drop("_back", *[f"_{k}" for k in keys]))


def _owner(attribute: str) -> str:
    if attribute in FACT_ATTRIBUTES:
        return "fact"
    for name, rel in RELATIONSHIPS.items():
        if attribute in rel.attributes:
            return name
    raise ValueError(f"unknown star attribute: {attribute}")


def star_query(star: Star, by: Sequence[str], filters: Mapping[str, Sequence] | None = None,
               measures: Sequence[str] | None = None, count_name: str = "order_count",
               extra: Mapping[str, tuple[Column, str]] | None = None,
               flag_returns: bool = False) -> DataFrame:
    """Fact measures by ``by`` attributes, keeping rows whose attributes are in ``filters``.

    ``measures`` defaults to all six; each gives ``<measure>_sum`` (widened to
    double). ``extra`` adds fact-level partial aggregates, each as
    ``name -> (partial aggregate, how to combine: 'sum' | 'min' | 'max')``.
    Filters compare byte for byte and NULL never qualifies. ``flag_returns``
    makes the fact-level column ``returned`` available to ``extra``.
    """
    measures = list(FACT_MEASURES if measures is None else measures)
    refused = [m for m in measures if m in NOT_MEASURES or m not in FACT_MEASURES]
    if refused:
        raise ValueError(f"not summable fact measures: {refused}")
    filters = dict(filters or {})
    extra = dict(extra or {})
    attributes = list(dict.fromkeys(list(by) + list(filters)))
    owners = {a: _owner(a) for a in attributes}
    dims = [d for d in RELATIONSHIPS if d in owners.values()]

    fact = star.fact
    for attr in PARTITION_ATTRIBUTES:
        if attr in filters:
            fact = fact.where(F.col(attr).isin(list(filters[attr])))
    if flag_returns or "returned" in attributes:
        fact = with_returned(fact, star)
    fact_keys = list(dict.fromkeys([a for a in attributes if owners[a] == "fact"]
                                   + [RELATIONSHIPS[d].fact_key for d in dims]))
    partial_aggs = [F.count(F.lit(1)).alias("_n")]
    partial_aggs += [F.sum(F.col(m).cast("double")).alias(f"_{m}") for m in measures]
    partial_aggs += [agg.alias(f"_x_{name}") for name, (agg, _) in extra.items()]
    partial = fact.groupBy(*fact_keys).agg(*partial_aggs)

    joined = partial
    for d in dims:
        rel = RELATIONSHIPS[d]
        wanted = {rel.attributes[a]: a for a in attributes if owners[a] == d}
        side = _dimension(star, d).select(F.col(rel.dim_key).alias(f"_k_{d}"),
                                          *[F.col(col).alias(attr) for col, attr in wanted.items()])
        joined = joined.join(side, joined[rel.fact_key] == side[f"_k_{d}"], "left").drop(f"_k_{d}")
    for attr, values in filters.items():
        joined = joined.where(F.col(attr).isin(list(values)))

    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    # A grand total over an empty fact still has one row, with count 0.
    final = [F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(count_name)]
    final += [F.sum(f"_{m}").alias(f"{m}_sum") for m in measures]
    final += [combine[how](f"_x_{name}").alias(name) for name, (_, how) in extra.items()]
    return joined.groupBy(*by).agg(*final)
