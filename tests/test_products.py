"""Products that share customers, and expected demand."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from compare import duckdb_rows
from starmart import schemas
from starmart.jobs import products
from starmart.operators import overlap
from starmart.operators.overlap import shared_members

BOUGHT = "product_id long, customer_id string"


def test_shared_members_match_counting_all_pairs(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(40), f"c{rng.randrange(30)}") for _ in range(400)]
    # One customer has every product; rows with a null take no part.
    rows += [(i, "busy") for i in range(60)] + [(None, "c1"), (1, None)]
    baskets = {}
    for item, member in rows:
        if item is not None and member is not None:
            baskets.setdefault(member, set()).add(item)
    expected = Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))
    df = spark.createDataFrame(rows, BOUGHT)
    for sizes in ({}, {"block_items": 7, "part_rows": 100}):
        found = shared_members(df, "product_id", "customer_id", **sizes).collect()
        assert len(found) == len(expected) and {(r.item, r.other): r.shared for r in found} == expected
    assert shared_members(df.limit(0), "product_id", "customer_id").count() == 0


def test_rows_are_sent_once_however_many_items_there_are(spark):
    # Made-up buyers of two products each, out of 6000.
    df = spark.range(6000).selectExpr("id AS product_id", "cast(id div 2 AS string) AS customer_id")
    assert overlap._dealt(df, "product_id", "customer_id", 2048, 1_000_000, 1 << 25).count() == 6000


def test_similar_products_are_ranked_with_ties_to_the_smaller_id(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (4, "a"), (5, "z"), (1, "a")]
    found = products.similar_by_buyers(spark.createDataFrame(rows, BOUGHT), keep=2).collect()
    ranked = {(r.product_id, r.rank): (r.other_product_id, r.shared_customers, r.similarity) for r in found}
    assert ranked == {(1, 1): (2, 2, 1.0), (1, 2): (3, 1, 0.5), (2, 1): (1, 2, 1.0), (2, 2): (3, 1, 0.5),
                      (3, 1): (4, 1, 1.0), (3, 2): (1, 1, 0.5), (4, 1): (3, 1, 1.0), (4, 2): (1, 1, 0.5)}


def sale(order, month, landed, quantity=12, product="Lamp", **other):
    values = {"order_id": order, "order_date": month, "landed_ts": landed, "quantity": quantity,
              "product_category": "Home", "product": product, "file_name": "f", **other}
    return tuple(values.get(c) for c in schemas.names(schemas.SALES_ROWS))


def test_demand_uses_only_what_is_known_at_the_cutoff(spark):
    landed, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    rows = [sale("1", dt.date(2024, 5, 3), dt.datetime(2024, 5, 5), quantity=99), sale("1", dt.date(2024, 5, 3), landed),
            sale("2", dt.date(2023, 6, 1), landed), sale("3", dt.date(2023, 5, 1), landed, 24),
            sale(None, dt.date(2024, 5, 3), landed), sale("4", dt.date(2024, 5, 3), late, product="New"),
            sale("5", None, landed, product="Undated"), sale("6", dt.date(2024, 5, 1), landed, product=None)]
    found = products.expected_demand(spark.createDataFrame(rows, schemas.SALES_ROWS), dt.date(2024, 7, 1)).collect()
    units = {(r["product"], r.order_month): r.forecast_units for r in found}
    months = [dt.date(2024, m, 1) for m in (7, 8, 9)]
    assert set(units) == {(p, m) for p in ("Lamp", "Undated") for m in months}
    # 24 units last year and 12 of the unnamed product, after 24 the year before: growth of 1.5.
    assert [units["Lamp", m] for m in months] == pytest.approx([2 * 1.5 ** ((h + 7.5) / 24) for h in range(3)])
    assert units["Undated", months[0]] == 0


@pytest.mark.parametrize("cutoff", [dt.date(2023, 7, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1)])
def test_demand_is_nearer_than_last_years_units(spark, data_root, cutoff):
    data_dir = f"{data_root}/sf0.01"
    _, rows = duckdb_rows(data_dir, """
        SELECT product_category, product, date_trunc('month', order_date)::DATE, sum(quantity) FROM (
          SELECT * FROM sales_rows WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_ts DESC, order_date DESC) = 1)
        GROUP BY ALL""")
    true = {(c, p, m): float(n or 0) for c, p, m, n in rows}
    ours = naive = 0.0
    for r in products.forecast_product_demand(spark, data_dir, cutoff).collect():
        now = true.get((r.product_category, r["product"], r.order_month), 0)
        ours += abs(r.forecast_units - now)
        naive += abs(true.get((r.product_category, r["product"], r.order_month.replace(year=r.order_month.year - 1)), 0) - now)
    assert 0 < ours <= 0.9 * naive
