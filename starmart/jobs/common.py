"""Shared pieces of the jobs: default parameters and the loaded warehouse.

Each job takes a Spark session and the folder holding the landed tables
(``sales_rows``, ``return_rows``, ``csv_lines``, ``landed_files`` and the
stored dimensions) and returns a DataFrame.

Jobs that query the star need the warehouse after one load of the whole
landing. It is built once per session and data folder, under the shared
checkpoint folder, and later jobs read its Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import SparkSession

from starmart.operators.incremental import UTC
from starmart.plans import warehouse as wh_plan
from starmart.plans.star import Star
from starmart.session import new_work_dir

# Batch time used when a job is not given one: after every landing and every stored load.
DEFAULT_BATCH_TS = dt.datetime(2025, 1, 1, tzinfo=UTC)
# Default mark of the change-set jobs.
DEFAULT_MARK = dt.datetime(2024, 7, 1, tzinfo=UTC)

_lock = threading.Lock()
_built: dict[tuple[str, str], str] = {}


def loaded_warehouse(spark: SparkSession, data_dir: str) -> wh_plan.Warehouse:
    """The warehouse after loading the whole landing of ``data_dir`` once at the default time."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _lock:
        root = _built.get(key)
        if root is None:
            root = new_work_dir(spark, "warehouse")
            wh_plan.build(spark, root, data_dir, DEFAULT_BATCH_TS)
            _built[key] = root
    return wh_plan.Warehouse(root)


def loaded_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.from_warehouse(spark, loaded_warehouse(spark, data_dir))
