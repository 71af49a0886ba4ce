"""Return risk: a model of which orders come back, trained on past return flags.

Each order is taken in its latest delivered version. Orders placed at least
``horizon_days`` before the newest order date have had time for their
returns to land; they are the training set, labelled 1 when some return row
says exactly 'Yes'. Younger orders with no 'Yes' yet are open and get a
score: the model's probability that they will be returned.

The model is a Spark ML pipeline (string indexers and one-hot encoders for
the labels, numeric measures, logistic regression), so fitting and scoring
run distributed on the executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.flags import is_returned
from starmart.operators.dedup import latest_per_key

CATEGORICAL = ["ship_mode", "product_category", "order_priority", "segment", "region"]
NUMERIC = ["discount", "quantity", "log_sales", "ship_days"]


@dataclass(frozen=True)
class RiskData:
    training: DataFrame  # orders old enough to know whether they came back, with ``label``
    open_orders: DataFrame  # younger orders not returned so far


def latest_orders(sales: DataFrame) -> DataFrame:
    """Each order in its latest delivered version (greatest landing time, then order date, then row)."""
    return latest_per_key(sales.where(F.col("order_id").isNotNull()), ["order_id"],
                          order_by=["landed_ts", "order_date"], hot_keys=False)


def returned_orders(returns: DataFrame) -> DataFrame:
    return returns.where(is_returned("return_flag") & F.col("order_id").isNotNull()) \
        .select("order_id").distinct().withColumn("label", F.lit(1.0))


def features(orders: DataFrame) -> DataFrame:
    """Model inputs: labels as text (NULL as its own value) and numeric measures (NULL as 0)."""
    c = F.col
    out = orders.withColumns({name: F.coalesce(c(name), F.lit("(none)")) for name in CATEGORICAL})
    return out.withColumns({
        "discount": F.coalesce(c("discount").cast("double"), F.lit(0.0)),
        "quantity": F.coalesce(c("quantity").cast("double"), F.lit(0.0)),
        "log_sales": F.log1p(F.greatest(F.coalesce(c("sales").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "ship_days": F.coalesce(F.datediff("shipping_date", "order_date").cast("double"), F.lit(0.0)),
    })


def split_by_horizon(orders: DataFrame, returns: DataFrame, horizon_days: int) -> RiskData:
    """Training orders and open orders, split at the newest order date minus the horizon."""
    newest = orders.agg(F.max("order_date")).first()[0]
    cutoff = (newest or dt.date(1900, 1, 1)) - dt.timedelta(days=horizon_days)
    labelled = orders.join(returned_orders(returns), "order_id", "left") \
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
    dated = F.col("order_date").isNotNull()
    training = labelled.where(dated & (F.col("order_date") <= F.lit(cutoff)))
    open_orders = labelled.where(dated & (F.col("order_date") > F.lit(cutoff)) & (F.col("label") == 0.0)) \
        .drop("label")
    return RiskData(features(training), features(open_orders))


def fit(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=indexers + [encoder, assembler, model]).fit(training)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Orders with ``return_probability`` from the model."""
    scored = model.transform(orders)
    return scored.withColumn("return_probability", vector_to_array("probability")[1])
