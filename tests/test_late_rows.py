"""No delivered row is lost: interrupted batches, grown landings, late files, wide headers."""

import datetime as dt

import pytest
from starmart.operators.merge import upsert_partitioned
from starmart.plans.bronze import bronze_changes
from starmart.plans.warehouse import Warehouse
from test_warehouse import B1, B2, landing, sale, stored

JUNE, JULY = dt.date(2021, 6, 1), dt.date(2021, 7, 1)


def orders(spark, wh, table="fact_sales"):
    return {r.order_id: r for r in wh.read(spark, table).collect()}


def test_gold_loads_rows_of_an_earlier_interrupted_batch(spark, work):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 4, day=JUNE)]), B1, stop_after="bronze_sales")
    wh.load_batch(spark, landing(spark, [sale("A-2", "AIR", 1, day=JULY, landed=B2)]), B2)
    assert set(orders(spark, wh)) == {"A-1", "A-2"}


def test_a_landing_that_grew_keeps_the_rows_of_its_new_partitions(spark, work, monkeypatch):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    wh.load_batch(spark, landing(spark, [sale("K-2", "AIR", 2, day=JULY)]), B1)
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_load_bronze_sales", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.load_batch(spark, landing(spark, [sale("K-1", "AIR", 1, day=JUNE, landed=B2)]), B2)
    grown = [sale("K-1", "AIR", 1, day=JUNE, landed=B2), sale("K-3", "AIR", 3, day=JULY, landed=B2)]
    wh.load_batch(spark, landing(spark, grown), B2)
    assert set(orders(spark, wh)) == set(orders(spark, wh, "bronze_sales")) == {"K-1", "K-2", "K-3"}


def test_source_rows_outside_the_listed_partitions_are_refused(spark, work):
    wh = Warehouse(work)
    table = wh.table("bronze_sales")
    rows = bronze_changes(*_parts(spark, [sale("A-1", "AIR", 1, day=JUNE)]), B1).rows
    table.overwrite_partitions(rows)
    with pytest.raises(Exception, match="outside the listed partitions"):
        upsert_partitioned(spark, table, rows, {}, touched=[(2021, 7)])


def _parts(spark, sales):
    one = landing(spark, sales)
    return one.sales, one.returns
