"""Physical plan properties that keep the loads and reports cheap at scale."""

import datetime as dt

from starmart import schemas
from starmart.jobs import bronze, gold
from starmart.operators.dedup import latest_per_key
from starmart.operators.merge import partition_filter
from starmart.plans.bronze import PARTITIONS, bronze_changes, bronze_history, bronze_table, changes_by_landing
from starmart.plans.gold import customer_source
from starmart.plans.star import Star, star_query
from starmart.sources import landing
from test_warehouse import UTC, sale


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def before_shuffle(df):
    """The part of a plan without joins that runs before its first shuffle."""
    plan = planned(df)
    assert "Exchange" in plan
    return plan[plan.rindex("Exchange"):]


def landed(spark, folder):
    """A data folder with one made-up sale and its return."""
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    spark.createDataFrame([sale("A-1", "AIR", 1, landed=at)], schemas.SALES_ROWS).write.parquet(f"{folder}/sales_rows.parquet")
    spark.createDataFrame([("A-1", "Yes", "n", "1", "Returns_t.csv", at)], schemas.RETURN_ROWS).write.parquet(
        f"{folder}/return_rows.parquet")
    return folder


def test_orders_are_not_sorted_before_the_shuffle(spark, work):
    sales = landing.sales_rows(spark, landed(spark, work))
    first = before_shuffle(latest_per_key(sales, ["order_id"], ["landed_ts"], hot_keys=False))
    assert "Sort" not in first and "WindowGroupLimit" not in first


def test_customers_are_not_sorted_before_the_shuffle(spark, work):
    data = landed(spark, work)
    for rows in (gold.latest_row_per_customer(spark, data), gold.customer_attribute_changes(spark, data)):
        assert "Sort" not in before_shuffle(rows)


def test_customer_load_reads_only_what_it_stores(spark, work):
    table = bronze_table(work)
    table.overwrite_partitions(spark.createDataFrame([("O-1", *[None] * 24)], schemas.BRONZE_SALES))
    plan = planned(customer_source(table.read(spark)))
    assert "customer_name" in plan and "product_category" not in plan and "shipping_cost" not in plan


def test_landed_rows_are_not_compared_before_the_shuffle(spark, work):
    _, repeated, _ = bronze.landing_outcomes(landing.sales_rows(spark, landed(spark, work)))
    assert "Aggregate" not in before_shuffle(repeated)


def test_history_shuffles_sales_once(spark, work):
    data, limit = landed(spark, work), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = planned(bronze_history(landing.sales_rows(spark, data), landing.return_rows(spark, data)))
    finally:
        spark.conf.set(limit, before)
    assert "Exchange" not in plan.split("SortMergeJoin")[0]


def test_one_landing_joins_no_whole_rows(spark, work):
    data, limit = landed(spark, work), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        changes = bronze_changes(landing.sales_rows(spark, data), landing.return_rows(spark, data), 1)
        plan = planned(changes.rows)
        repeated = planned(bronze.duplicate_order_report(spark, data))
    finally:
        spark.conf.set(limit, before)
    # Rows are shuffled by month, as they are stored; only keys meet the flags.
    assert "rangepartitioning(order_year" in plan and "shipping_cost" not in plan.split("SortMergeJoin")[1]
    assert "Join" not in repeated


def test_replayed_landings_shuffle_whole_rows_once(spark, work):
    data, limit = landed(spark, work), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = planned(changes_by_landing(landing.sales_rows(spark, data), landing.return_rows(spark, data)))
    finally:
        spark.conf.set(limit, before)
    # By landing, as the change log is stored.
    assert "rangepartitioning(landed_ts" in plan and "shipping_cost" not in plan.split("SortMergeJoin")[1]


def test_tasks_after_a_shuffle_stay_small(spark, work):
    landing.sales_rows(spark, landed(spark, work))
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes").rstrip("b")) <= 16 << 20


def test_tasks_that_read_landed_rows_stay_small(spark, work):
    rows = [sale(f"A-{i}", "AIR", 1) for i in range(96)]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 96), schemas.SALES_ROWS).write.parquet(f"{work}/sales_rows.parquet")
    # Each of the 96 files counts as 4 MB at least.
    assert landing.sales_rows(spark, work).rdd.getNumPartitions() >= 24


def test_rows_laid_out_by_month_are_written_without_a_shuffle(spark, work):
    table = bronze_table(work)
    rows = [tuple({"order_id": f"O-{i}", "order_year": 2024, "order_month": 1}.get(c) for c in schemas.names(schemas.BRONZE_SALES))
            for i in range(6)]
    two_tasks = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schemas.BRONZE_SALES)
    for by_partition, files in ((False, 1), (True, 2)):
        table.overwrite_partitions(two_tasks, by_partition=by_partition)
        assert len(table.read(spark).inputFiles()) == files and table.read(spark).count() == 6


def test_touched_partitions_are_pruned(spark, work):
    table = bronze_table(work)
    rows = [tuple({"order_id": f"O-{i}", "order_date": dt.date(2024, 1 + i % 3, 1), "order_year": 2024,
                   "order_month": 1 + i % 3}.get(c) for c in schemas.names(schemas.BRONZE_SALES))
            for i in range(6)]
    table.overwrite_partitions(spark.createDataFrame(rows, schemas.BRONZE_SALES))
    read = table.read(spark).where(partition_filter([(2024, 2)], PARTITIONS))
    plan = read._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [" in plan and "order_month" in plan.split("PartitionFilters: [")[1]
    assert read.count() == 2


def test_star_query_aggregates_before_joining(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in (
        ("fact", schemas.FACT_SALES), ("date", schemas.DIM_DATE), ("customer", schemas.DIM_CUSTOMER),
        ("product", schemas.DIM_PRODUCT), ("ship", schemas.DIM_SHIP_MODE),
        ("priority", schemas.DIM_ORDER_PRIORITY), ("ret", schemas.ORDER_RETURN))}
    star = Star(empty["fact"], empty["date"], empty["customer"], empty["product"], empty["ship"],
                empty["priority"], empty["ret"])
    plan = star_query(star, ["region"])._jdf.queryExecution().optimizedPlan().toString()
    # The innermost aggregate (over the fact) sits below the join to the customer dimension.
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [customer_id" in plan[join_at:]


def test_star_query_reads_only_the_years_asked_for(spark, work):
    rows = [tuple({"order_id": f"O-{year}", "order_date": dt.date(year, 3, 1), "order_year": year,
                   "order_month": 3}.get(c) for c in schemas.names(schemas.FACT_SALES))
            for year in (2022, 2023, 2024)]
    fact = spark.createDataFrame(rows, schemas.FACT_SALES)
    fact.write.partitionBy("order_year", "order_month").parquet(f"{work}/fact")
    fact = spark.read.schema(schemas.FACT_SALES).parquet(f"{work}/fact")
    days = [tuple({"business_date": dt.date(year, 3, 1), "business_year": year}.get(c)
                  for c in schemas.names(schemas.DIM_DATE)) for year in (2022, 2023, 2024)]
    others = [spark.createDataFrame([], s) for s in (
        schemas.DIM_CUSTOMER, schemas.DIM_PRODUCT, schemas.DIM_SHIP_MODE, schemas.DIM_ORDER_PRIORITY,
        schemas.ORDER_RETURN)]
    out = star_query(Star(fact, spark.createDataFrame(days, schemas.DIM_DATE), *others), ["order_year"],
                     filters={"order_year": [2023, 2024]})
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "order_year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted((r.order_year, r.order_count) for r in out.collect()) == [(2023, 1), (2024, 1)]
