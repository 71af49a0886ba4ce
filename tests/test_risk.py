"""The return-risk model learns a planted pattern and scores open orders."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart import schemas
from starmart.jobs.risk import return_risk_scores
from starmart.plans import risk

UTC = dt.timezone.utc


def made_up_orders(spark, n=600):
    # Made-up orders: every "Toys" order by "Same Day" comes back, nothing else does.
    rows, rets = [], []
    cats, modes = ["Toys", "Garden", "Books"], ["Same Day", "First Class", "Standard Class"]
    for i in range(n):
        cat, mode = cats[i % 3], modes[(i // 3) % 3]
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 300)
        row = dict.fromkeys(schemas.SALES_COLUMNS)
        row.update(order_id=f"O-{i}", order_date=day, shipping_date=day, ship_mode=mode, product_category=cat,
                   product="P", sales=10.0 + i % 7, quantity=1 + i % 4, discount=0.1, order_priority="High",
                   customer_id=f"C-{i % 50}", segment="Consumer", region="West", file_name="Sales_t.csv",
                   landed_ts=dt.datetime(2024, 11, 1, tzinfo=UTC))
        rows.append(tuple(row[c] for c in schemas.names(schemas.SALES_ROWS)))
        if cat == "Toys" and mode == "Same Day":
            rets.append((f"O-{i}", "Yes", "x", "1", "Returns_t.csv", dt.datetime(2024, 11, 1, tzinfo=UTC)))
    return (spark.createDataFrame(rows, schemas.SALES_ROWS), spark.createDataFrame(rets, schemas.RETURN_ROWS))


def test_held_out_accuracy(spark):
    sales, returns = made_up_orders(spark)
    data = risk.split_by_horizon(risk.latest_orders(sales), returns, horizon_days=0)
    train, test = data.training.randomSplit([0.7, 0.3], seed=7)
    scored = risk.fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.95


def test_scores_open_orders_only(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    scores = return_risk_scores(spark, data_dir)
    rows = scores.collect()
    assert rows and all(0.0 <= r.return_probability <= 1.0 for r in rows)
    assert scores.select("order_id").distinct().count() == len(rows)
    newest = spark.read.parquet(f"{data_dir}/sales_rows.parquet").agg(F.max("order_date")).first()[0]
    assert min(r.order_date for r in rows) > newest - dt.timedelta(days=56)


def test_orders_are_reduced_once_for_fitting_and_scoring(spark, data_root):
    read = return_risk_scores(spark, f"{data_root}/sf0.001").inputFiles()
    assert read and not any("sales_rows" in f for f in read)
