"""The batch load over Bronze and the seven Gold tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import gold
from starmart.plans.erasure import erase_customers
from starmart.plans.warehouse import STEPS, BatchRefused, Warehouse, empty_landing
from starmart.sources.landing import Landing, StoredDimensions

UTC = dt.timezone.utc
B1, B2 = dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2024, 3, 1, tzinfo=UTC)
OLD = dt.datetime(2020, 1, 1, tzinfo=UTC)


def sale(order_id, ship, qty, city="Town", day=dt.date(2021, 1, 1), landed=B1):
    row = dict.fromkeys(schemas.SALES_COLUMNS)
    row.update(order_id=order_id, order_date=day, shipping_date=day + dt.timedelta(days=3), ship_mode=ship,
               product_category="Tools", product="Hammer", sales=12.5, quantity=qty, profit=10.0,
               order_priority="High", customer_id="C-1", customer_name="Test Name", segment="Consumer",
               city=city, region="West", file_name="Sales_t.csv", landed_ts=landed)
    return tuple(row[c] for c in schemas.names(schemas.SALES_ROWS))


def stored(spark):
    # Made-up dimensions as an earlier load would have left them.
    return StoredDimensions(
        spark.createDataFrame([("C-9", "Old", "Corporate", "X", "Y", "Z", "East", OLD, OLD)], schemas.DIM_CUSTOMER),
        spark.createDataFrame([(7, "Tools", "Hammer", OLD, OLD)], schemas.DIM_PRODUCT),
        spark.createDataFrame([(1, "AIR", OLD, OLD)], schemas.DIM_SHIP_MODE),
        spark.createDataFrame([(4, "High", OLD, OLD)], schemas.DIM_ORDER_PRIORITY))


def landing(spark, sales, returns=()):
    return Landing(spark.createDataFrame(list(sales), schemas.SALES_ROWS),
                   spark.createDataFrame(list(returns), schemas.RETURN_ROWS))


def snapshot(spark, wh):
    return {n: sorted((tuple(r) for r in wh.read(spark, n).collect()), key=repr) for n in STEPS}


def test_two_batches(spark, work):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 4), sale("A-2", "RAIL", 1)],
                                 [("A-1", "Yes", "n", "1", "Returns_t.csv", B1)]), B1)
    wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 5, city="Moved", landed=B2),
                                         sale("A-3", "DRONE", 2, city="Moved", landed=B2),
                                         sale("A-4", None, 1, city="Moved", landed=B2)]), B2)
    fact = {r.order_id: r for r in wh.read(spark, "fact_sales").collect()}
    assert sorted(fact) == ["A-1", "A-2", "A-3"]
    assert (fact["A-1"].price, fact["A-1"].quantity, fact["A-1"].sales) == (12.5, 5.0, 62.5)
    assert fact["A-1"].created_ts.replace(tzinfo=UTC) == B1 and fact["A-1"].modified_ts.replace(tzinfo=UTC) == B2
    modes = {r.ship_mode: r.ship_mode_id for r in wh.read(spark, "dim_ship_mode").collect()}
    assert modes == {"AIR": 1, "RAIL": 2, "DRONE": 3}
    bronze = {r.order_id: r for r in wh.read(spark, "bronze_sales").collect()}
    assert bronze["A-1"].quantity == 5 and bronze["A-1"].return_flag is None
    assert bronze["A-1"].created_ts.replace(tzinfo=UTC) == B1
    customers = {r.customer_id: r for r in wh.read(spark, "dim_customer").collect()}
    assert customers["C-1"].city == "Moved" and customers["C-9"].city == "X"
    assert [r.order_id for r in wh.read(spark, "order_return").collect()] == ["A-1"]
    days = [r.business_date for r in wh.read(spark, "dim_date").collect()]
    assert days == [dt.date(2021, 1, 1)]
    assert [r.product_id for r in wh.read(spark, "dim_product").collect()] == [7]


def test_the_fact_load_keeps_only_columns_in_use(spark, work, monkeypatch):
    look_up, kept = gold.look_up_star_keys, []
    monkeypatch.setattr(gold, "look_up_star_keys", lambda rows, *dims: kept.append(rows.columns) or look_up(rows, *dims))
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 4)]), B1)
    assert len(kept) == 1 and not {*schemas.CUSTOMER_ATTRIBUTES, "aging", "return_flag"} & {*kept[0]}


def test_refuses_batch_time_that_does_not_advance(spark, work):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 4)]), B2)
    with pytest.raises(BatchRefused):
        wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 4)]), B1)


def test_empty_landing_changes_nothing(spark, work):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 4)]), B1)
    before = snapshot(spark, wh)
    wh.load_batch(spark, empty_landing(spark), B2)
    assert snapshot(spark, wh) == before


@pytest.mark.parametrize("stop_after", ["bronze_sales", "dim_date", "dim_product"])
def test_restart_equals_one_run(spark, work, stop_after):
    batch = [sale("A-1", "AIR", 4), sale("A-2", "TRUCK", 1, city="Else")]
    once = Warehouse(work + "/once")
    once.seed(spark, stored(spark))
    once.load_batch(spark, landing(spark, batch), B1)
    twice = Warehouse(work + "/twice")
    twice.seed(spark, stored(spark))
    twice.load_batch(spark, landing(spark, batch), B1, stop_after=stop_after)
    twice.load_batch(spark, landing(spark, batch), B1)
    assert snapshot(spark, twice) == snapshot(spark, once)


def test_second_batch_with_returns_in_one_of_two_changed_months(spark, work):
    june, july = dt.date(2021, 6, 1), dt.date(2021, 7, 1)
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    wh.load_batch(spark, landing(spark, [sale("A-1", "AIR", 4, day=june), sale("A-2", "AIR", 1, day=july)],
                                 [("A-1", "Yes", "n", "1", "Returns_t.csv", B1)]), B1)
    wh.load_batch(spark, landing(spark, [sale("A-3", "RAIL", 2, day=june, landed=B2),
                                         sale("A-2", "RAIL", 3, day=july, landed=B2)],
                                 [("A-3", "Yes", "n", "1", "Returns_t.csv", B2)]), B2)
    got = {name: wh.read(spark, name).collect() for name in STEPS}
    assert {r.order_id: (r.quantity, r.return_flag) for r in got["bronze_sales"]} == {
        "A-1": (4, "Yes"), "A-2": (3, None), "A-3": (2, "Yes")}
    assert sorted(r.order_id for r in got["order_return"]) == ["A-1", "A-3"]
    assert {r.order_id: (r.quantity, r.ship_mode_id) for r in got["fact_sales"]} == {
        "A-1": (4.0, 1), "A-2": (3.0, 2), "A-3": (2.0, 2)}
    assert {r.ship_mode: r.modified_ts.replace(tzinfo=UTC) for r in got["dim_ship_mode"]} == {"AIR": B1, "RAIL": B2}
    assert [(r.order_priority_id, r.modified_ts.replace(tzinfo=UTC)) for r in got["dim_order_priority"]] == [(4, B2)]
    assert [(r.product_id, r.created_ts.replace(tzinfo=UTC)) for r in got["dim_product"]] == [(7, OLD)]
    assert {r.customer_id for r in got["dim_customer"]} == {"C-1", "C-9"}
    assert len(got["dim_date"]) == 31


@pytest.mark.parametrize("sales, lost_sales, lost_returns", [
    ([], 0, ["Z-1"]),                        # returns only
    ([sale(None, "AIR", 1)], 1, ["Z-1"]),    # no sale has an order id
])
def test_landings_that_change_nothing_are_reported(spark, work, sales, lost_sales, lost_returns):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    done = wh.load_batch(spark, landing(spark, sales, [("Z-1", "Yes", "n", "1", "Returns_t.csv", B1)]), B1)
    report = {n: spark.read.parquet(wh.report_path(done.batch_ts, n)) for n in ("rejected_sales", "unmatched_returns")}
    assert report["rejected_sales"].count() == lost_sales
    assert [r.order_id for r in report["unmatched_returns"].collect()] == lost_returns
    assert wh.read(spark, "bronze_sales").count() == 0


def test_a_write_that_fails_half_way_leaves_the_old_table(spark, work):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    days = [dt.date(2021, m, 1) for m in (1, 2, 3)]
    wh.load_batch(spark, landing(spark, [sale(f"A-{d.month}", "AIR", 1, day=d) for d in days]), B1)
    table, before = wh.table("bronze_sales"), snapshot(spark, wh)
    # March's rows fail while January's and February's are written.
    broken = table.read(spark).withColumn("quantity", F.when(F.col("order_month") < 3, F.lit(9)).otherwise(
        F.raise_error(F.lit("made to fail")).cast("int")))
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite_partitions(broken)
    assert snapshot(spark, wh) == before


def test_append_adds_rows_to_old_and_new_partitions(spark, work):
    table = Warehouse(work).table("order_return")
    table.create(spark)
    assert table.exists(spark) and table.read(spark).count() == 0
    for month in (1, 2, 1):
        table.append(spark.createDataFrame([("A-1", "Yes", 2021, month, B1, B1)], schemas.ORDER_RETURN))
    assert sorted(r.order_month for r in table.read(spark).collect()) == [1, 1, 2]
    table.overwrite_partitions(spark.createDataFrame([("A-9", "Yes", 2021, 1, B2, B2)], schemas.ORDER_RETURN))
    assert sorted((r.order_id, r.order_month) for r in table.read(spark).collect()) == [("A-1", 2), ("A-9", 1)]


def test_erased_customers_leave_orders_and_no_copies(spark, work):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    # Made-up customers C-1 and C-2; one sale of C-1 has no order id and is only in the report.
    rows = [sale("A-1", "AIR", 1, city="Secret town"), sale("A-2", "AIR", 2, day=dt.date(2021, 2, 1)),
            sale(None, "AIR", 3, city="Secret town")]
    other = list(rows[1])
    other[schemas.SALES_COLUMNS.index("customer_id")] = "C-2"
    done = wh.load_batch(spark, landing(spark, [rows[0], tuple(other), rows[2]]), B1)
    before = snapshot(spark, wh)
    erased, left = erase_customers(spark, wh, ["C-1", "C-9", "no one"])
    assert {k: v for k, v in erased.items() if v} == {"bronze_sales": 1, "fact_sales": 1, "dim_customer": 2} and not left
    bronze = {r.order_id: r for r in wh.read(spark, "bronze_sales").collect()}
    assert (bronze["A-1"].customer_id, bronze["A-1"].city, bronze["A-1"].quantity) == (None, None, 1)
    assert (bronze["A-2"].customer_id, bronze["A-2"].city) == ("C-2", "Town")
    assert {r.order_id: r.customer_id for r in wh.read(spark, "fact_sales").collect()} == {"A-1": None, "A-2": "C-2"}
    assert [r.customer_id for r in wh.read(spark, "dim_customer").collect()] == ["C-2"]
    assert {n: rows for n, rows in snapshot(spark, wh).items() if rows == before[n]}.keys() == \
        set(STEPS) - {"bronze_sales", "fact_sales", "dim_customer"}
    assert spark.read.parquet(wh.report_path(done.batch_ts, "rejected_sales")).first().city is None
    # No file anywhere in the warehouse holds the values any more.
    everything = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").format("binaryFile")
    assert everything.load(work).where(F.col("content").contains(F.lit(b"Secret town"))).count() == 0
    assert not any(erase_customers(spark, wh, ["C-1"])[0].values())


def test_a_small_batch_rewrites_only_its_customers(spark, work):
    wh = Warehouse(work)
    wh.seed(spark, stored(spark))
    many = []
    for i in range(60):
        row = list(sale(f"A-{i}", "AIR", 1))
        row[schemas.SALES_COLUMNS.index("customer_id")] = f"C-{i}"
        many.append(tuple(row))
    wh.load_batch(spark, landing(spark, many), B1)
    table = wh.table("dim_customer")
    before = set(table.read(spark).inputFiles())
    wh.load_batch(spark, landing(spark, [sale("B-1", "AIR", 1, city="Moved", landed=B2)]), B2)
    assert len(before - set(table.read(spark).inputFiles())) == 1
    assert {r.customer_id: r.city for r in table.read(spark).collect()} == {
        **{f"C-{i}": "Town" for i in range(60)}, "C-1": "Moved"}
