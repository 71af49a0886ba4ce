"""Bronze semantics: one row per key, return flags, replay in landing order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.jobs import bronze as jobs
from starmart.jobs.bronze import replay
from starmart.plans.bronze import bronze_changes, bronze_history, bronze_table, history_changes

UTC = dt.timezone.utc
T1, T2, T3 = (dt.datetime(2024, 1, d, 2, tzinfo=UTC) for d in (1, 8, 15))


def sale(order_id, day, qty, landed, city="Town", ship="AIR", file="Sales_x.csv"):
    row = dict.fromkeys(schemas.SALES_COLUMNS)
    row.update(order_id=order_id, order_date=day, quantity=qty, city=city, ship_mode=ship,
               product_category="Tools", product="Hammer", order_priority="High", customer_id="C-1",
               sales=2.5, file_name=file, landed_ts=landed)
    return tuple(row[c] for c in schemas.names(schemas.SALES_ROWS))


def ret(order_id, flag, landed):
    return (order_id, flag, "who", "1.0", "Returns_x.csv", landed)


def landings(spark):
    # Made-up deliveries: repeats, a month move, a late return and a key without an order id.
    d1, d2 = dt.date(2023, 12, 30), dt.date(2024, 1, 2)
    sales = spark.createDataFrame([
        sale("A", d1, 1, T1), sale("A", d1, 1, T1), sale("B", d1, 2, T1), sale(None, d1, 9, T1),
        sale("A", d1, 5, T2), sale("B", d2, 3, T2), sale("C", None, 4, T2), sale("C", None, 6, T2),
        sale("B", d2, 7, T3),
    ], schemas.SALES_ROWS)
    returns = spark.createDataFrame([
        ret("A", "yes", T1), ret("A", "Yes", T1), ret("B", "No", T2), ret("B", "Y", T2),
        ret("C", "Yes", T3), ret("Z", "Yes", T2), ret(None, "Yes", T1),
    ], schemas.RETURN_ROWS)
    return sales, returns


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_landing(spark):
    sales, returns = landings(spark)
    ch = bronze_changes(sales, returns, T3)
    got = {(r.order_year, r.order_month, r.order_id): (r.quantity, r.return_flag) for r in ch.rows.collect()}
    assert got == {(2023, 12, "A"): (5, "Yes"), (2023, 12, "B"): (2, "Y"), (2024, 1, "B"): (7, "Y"),
                   (None, None, "C"): (6, "Yes")}
    assert ch.rejected.count() == 1
    assert sorted((r.order_id for r in ch.unmatched_returns.collect()), key=str) == [None, "Z"]


@pytest.mark.parametrize("merge_after", [1, 2, 64])
def test_replay_equals_history(spark, work, merge_after):
    sales, returns = landings(spark)
    sequential = replay(spark, sales, returns, work, merge_after).read(spark)
    assert rows(sequential) == rows(bronze_history(sales, returns))
    got = {(r.order_month, r.order_id): (r.quantity, r.return_flag, r.created_ts.day, r.modified_ts.day)
           for r in sequential.collect()}
    # A keeps its first landing as creation time; B's return of T2 came with its own sale;
    # C's return landed later than C and is not applied.
    assert got[(12, "A")] == (5, None, 1, 8)
    assert got[(1, "B")] == (7, None, 8, 15)
    assert got[(12, "B")] == (2, None, 1, 1)
    assert got[(None, "C")] == (6, None, 8, 8)


def test_reads_include_landings_not_merged_yet(spark, work, monkeypatch):
    sales, returns = landings(spark)
    merge, seen = jobs.upsert_rows, []

    def read_before_merge(*args):
        seen.append(rows(bronze_table(work).read(spark)))
        return merge(*args)

    monkeypatch.setattr(jobs, "upsert_rows", read_before_merge)
    replay(spark, sales, returns, work, merge_after=2)
    assert seen == [rows(bronze_history(sales.where(F.col("landed_ts") <= t), returns)) for t in (T2, T3)]


def test_micro_batch_of_landings_equals_landing_by_landing(spark, work):
    sales, returns = landings(spark)
    # Every return delivered so far applies: the streaming rule.
    merged = history_changes(sales, returns).rows
    flags = {r.order_id: r.return_flag for r in merged.collect()}
    assert flags == {"A": "Yes", "B": "Y", "C": "Yes"}
    per_landing = bronze_history(sales, returns.withColumn("landed_ts", F.lit(T1).cast("timestamp")))
    assert merged.count() == per_landing.count()
