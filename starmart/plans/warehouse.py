"""The warehouse: Bronze and the seven Gold tables under one root, and the
batch load that keeps them in step.

``Warehouse.load_batch`` applies one landing to all eight tables in
dependency order under a single batch time. Every Gold load reads only the
Bronze rows newer than its own high-water mark, from the Bronze partitions
changed since then, so rows of an earlier batch that stopped half-way are
loaded as well. The batch time must advance past everything
stored; a batch that was started but not finished may be run again with
the same time, and then finishes what is left (each step is an idempotent
upsert or rebuild, and a finished step finds no rows above its mark).
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.flags import is_returned
from starmart.operators.incremental import FLOOR_MICROS, changed_since, to_micros
from starmart.operators.merge import partition_filter, upsert_partitioned
from starmart.plans import gold
from starmart.plans.bronze import (PARTITIONS, BronzeChanges, bronze_changes, bronze_table,
                                   upsert_bronze)
from starmart.sources import storage
from starmart.sources.landing import Landing, StoredDimensions
from starmart.sources.tables import Table

STEPS = ["bronze_sales", "order_return", "dim_order_priority", "dim_ship_mode", "dim_date",
         "dim_customer", "dim_product", "fact_sales"]
DIMENSIONS = ["dim_order_priority", "dim_ship_mode", "dim_customer", "dim_product"]
# Dimensions that issue surrogate keys, and the Bronze columns their members come from.
KEYED = ["dim_order_priority", "dim_ship_mode", "dim_product"]
LABELS = ["order_priority", "ship_mode", "product_category", "product"]
# Parts of a change set that no table takes, and the reports that keep them.
REPORTS = {"rejected": "rejected_sales", "unmatched_returns": "unmatched_returns"}
TABLE_ROWS = "table_name string, row_count bigint"


class BatchRefused(ValueError):
    """The batch time does not advance past what is stored."""


@dataclass
class BatchResult:
    batch_ts: int
    touched: list
    row_counts: dict


class Warehouse:
    """The eight tables under ``root``.

    ``customer_buckets`` is the number of parts the customer dimension is stored in, fixed for a
    warehouse's life: a batch rewrites those its customers fall into. Choose it so that a part holds about a
    gigabyte.
    """

    def __init__(self, root: str, customer_buckets: int = 16):
        self.root = root.rstrip("/")
        self._marks: dict = {}
        self._labels: DataFrame | None = None
        # Report folders that this object wrote.
        self.own_reports: set[str] = set()
        r = self.root
        self.tables = {
            "bronze_sales": bronze_table(r),
            "order_return": Table("order_return", f"{r}/order_return", schemas.ORDER_RETURN,
                                  ("order_year", "order_month", "order_id"), PARTITIONS),
            "dim_order_priority": Table("dim_order_priority", f"{r}/dim_order_priority",
                                        schemas.DIM_ORDER_PRIORITY, ("order_priority",)),
            "dim_ship_mode": Table("dim_ship_mode", f"{r}/dim_ship_mode", schemas.DIM_SHIP_MODE,
                                   ("ship_mode",)),
            "dim_date": Table("dim_date", f"{r}/dim_date", schemas.DIM_DATE, ("business_date",),
                              ("business_year",)),
            "dim_customer": Table("dim_customer", f"{r}/dim_customer", schemas.DIM_CUSTOMER,
                                  ("customer_id",), buckets=customer_buckets),
            "dim_product": Table("dim_product", f"{r}/dim_product", schemas.DIM_PRODUCT,
                                 ("product_category", "product")),
            "fact_sales": Table("fact_sales", f"{r}/fact_sales", schemas.FACT_SALES,
                                ("order_year", "order_month", "order_id"), PARTITIONS),
        }

    def table(self, name: str) -> Table:
        return self.tables[name]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.tables[name].read(spark)

    def create_tables(self, spark: SparkSession) -> None:
        """Create those of the eight tables that do not exist yet, empty."""
        for table in self.tables.values():
            table.create(spark)

    def register_views(self, spark: SparkSession) -> None:
        """Make the eight tables, as they are now, available to the session's SQL by their names."""
        for name in STEPS:
            self.read(spark, name).createOrReplaceTempView(name)

    # -- setup ----------------------------------------------------------------------------
    def seed(self, spark: SparkSession, dims: StoredDimensions) -> None:
        """Start from dimensions left by earlier loads (only where none is stored yet)."""
        for name, df in (("dim_customer", dims.customer), ("dim_product", dims.product),
                         ("dim_ship_mode", dims.ship_mode), ("dim_order_priority", dims.priority)):
            if not self.tables[name].exists(spark):
                self.tables[name].overwrite(spark, df)

    # -- batch log ------------------------------------------------------------------------
    def _log(self, batch: int, state: str) -> str:
        return f"{self.root}/_batches/{batch:020d}.{state}"

    def _step_log(self, step: str) -> str:
        return f"{self.root}/_steps/{step}"

    def _step_done(self, spark: SparkSession, step: str, batch: int) -> bool:
        return storage.exists(spark, f"{self._step_log(step)}/{batch:020d}")

    def marks(self, spark: SparkSession) -> dict:
        """Every table's high-water mark (microseconds since the epoch, UTC).

        A table's mark is the last batch whose step for it finished, read from
        the step log, so no large table is scanned. A dimension that no batch
        has loaded yet carries the times of earlier loads: its own greatest
        ``modified_ts`` (one small aggregate over the four dimensions).
        """
        out = {}
        for step in STEPS:
            logged = [int(f) for f in storage.list_files(spark, self._step_log(step)) if f.isdigit()]
            if logged:
                out[step] = max(logged)
        seeded = [n for n in DIMENSIONS if n not in out]
        if seeded:
            parts = [self.read(spark, n).agg(F.max(F.unix_micros("modified_ts")).alias("mark"))
                     .select(F.lit(n).alias("name"), "mark") for n in seeded]
            for r in reduce(DataFrame.unionByName, parts).collect():
                out[r["name"]] = FLOOR_MICROS if r["mark"] is None else int(r["mark"])
        return {step: out.get(step, FLOOR_MICROS) for step in STEPS}

    def _check_batch_time(self, spark: SparkSession, batch: int) -> bool:
        """Refuse a batch time that does not advance; True if resuming that batch."""
        self._marks = self.marks(spark)
        if storage.exists(spark, self._log(batch, "started")) and \
                not storage.exists(spark, self._log(batch, "done")):
            return True
        # Bronze, the fact and the returns table only change under logged batches; the
        # dimensions may also carry times from earlier loads, so their marks count too.
        newest = self._newest(spark)
        if batch <= newest:
            raise BatchRefused(f"batch time {batch} does not advance past stored time {newest}")
        return False

    def _newest(self, spark: SparkSession) -> int:
        logged = [int(f.split(".")[0]) for f in storage.list_files(spark, f"{self.root}/_batches")]
        return max(logged + [self._marks[n] for n in DIMENSIONS])

    def named_batch(self, spark: SparkSession, name: str, wanted: int) -> int:
        """The time of the batch ``name``: ``wanted``, or just after all that is stored if that is later.

        It is written down, so a batch that runs again has the time it had before.
        """
        log = f"{self.root}/_named/{name}"
        if not storage.exists(spark, log):
            self._marks = self.marks(spark)
            storage.write_text(spark, log, str(max(wanted, self._newest(spark) + 1)))
        return int(storage.read_text(spark, log))

    def batch_done(self, spark: SparkSession, batch_ts) -> bool:
        return storage.exists(spark, self._log(to_micros(batch_ts), "done"))

    def mark_done(self, spark: SparkSession, batch_ts) -> None:
        storage.write_text(spark, self._log(to_micros(batch_ts), "done"), "done")

    def note_file(self, spark: SparkSession, batch: int, file_name: str) -> None:
        """Write down which file the batch ``batch`` loads."""
        storage.write_text(spark, f"{self.root}/_files/{batch:020d}", file_name)

    def files(self, spark: SparkSession) -> DataFrame:
        """The noted files and the ``modified_ts`` of the rows each wrote last: one row for each file."""
        rows = [(int(f), storage.read_text(spark, f"{self.root}/_files/{f}"))
                for f in storage.list_files(spark, f"{self.root}/_files")]
        return spark.createDataFrame(rows, "micros long, file_name string").select(
            "file_name", F.timestamp_micros("micros").alias("modified_ts"))

    def report_path(self, batch: int, name: str) -> str:
        return f"{self.root}/_reports/{batch:020d}/{name}"

    # -- the batch ------------------------------------------------------------------------
    def load_batch(self, spark: SparkSession, landing: Landing, batch_ts,
                   stop_after: str | None = None, counts: bool = True) -> BatchResult:
        """Apply one landing to Bronze and all Gold tables under ``batch_ts``.

        ``stop_after`` ends the run after the named step, as an interruption
        would; running the same batch again completes it.
        """
        changes = bronze_changes(landing.sales, landing.returns, batch_ts)
        return self.load_changes(spark, changes, batch_ts, stop_after, counts)

    def load_changes(self, spark: SparkSession, changes: BronzeChanges, batch_ts,
                     stop_after: str | None = None, counts: bool = True) -> BatchResult:
        """Apply a prepared Bronze change set, then every Gold table, under ``batch_ts``."""
        batch = to_micros(batch_ts)
        resuming = self._check_batch_time(spark, batch)
        # Distinct year-month pairs of the change set: bounded by the calendar. A resumed batch
        # lists them again, as its landing may have grown.
        touched = sorted(set(tuple(r) for r in changes.keyed_sales.select(*PARTITIONS)
                             .distinct().collect()), key=repr)
        if not resuming:
            storage.write_text(spark, self._log(batch, "started"), json.dumps(touched))
        steps = STEPS[:STEPS.index(stop_after) + 1] if stop_after else STEPS
        steps = [s for s in steps if touched and not self._step_done(spark, s, batch)]

        def report(name):
            path = self.report_path(batch, REPORTS[name])
            getattr(changes, name).write.mode("overwrite").parquet(path)
            self.own_reports.add(path)

        with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
            # Also for a landing that can't change any table: its rows would otherwise be lost unseen.
            reports = [pool.submit(inheritable_thread_target(spark)(report), name) for name in REPORTS]
            self._run_steps(spark, steps, changes, batch, touched)
            for written in reports:
                written.result()
        if stop_after and touched:
            return BatchResult(batch, touched, {})
        storage.write_text(spark, self._log(batch, "done"), "done")
        return BatchResult(batch, touched, self.row_counts(spark) if counts else {})

    def _run_steps(self, spark, steps, changes, batch, touched) -> None:
        """Load the tables ``steps``: Bronze first, then those that need no other at the same time, then the fact."""
        def load(step):
            note = getattr(self, f"_load_{step}")(spark, changes, batch, touched)
            storage.write_text(spark, f"{self._step_log(step)}/{batch:020d}", note or "done")

        if "bronze_sales" in steps:
            load("bronze_sales")
        keyed = [s for s in steps if s in KEYED]
        if keyed:
            self._labels = self._changed_labels(spark, keyed)
        try:
            with ThreadPoolExecutor(max_workers=len(STEPS)) as pool:
                running = {s: pool.submit(inheritable_thread_target(spark)(load), s)
                           for s in steps if s not in ("bronze_sales", "fact_sales")}
                if "fact_sales" in steps:
                    for step in keyed:
                        running[step].result()
                    load("fact_sales")
                for step in running.values():
                    step.result()
        finally:
            if self._labels is not None:
                self._labels.unpersist()
                self._labels = None

    def row_counts(self, spark: SparkSession) -> dict:
        """Rows of each table, counted in one job."""
        parts = [self.read(spark, n).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("name"), "rows") for n in STEPS]
        return {r["name"]: int(r["rows"]) for r in reduce(DataFrame.unionByName, parts).collect()}

    def row_counts_df(self, spark: SparkSession, counts: dict | None = None) -> DataFrame:
        counts = counts or self.row_counts(spark)
        return spark.createDataFrame([(n, int(counts[n])) for n in STEPS], TABLE_ROWS)

    def _stats(self, spark: SparkSession) -> dict[tuple, list]:
        """Per Bronze partition: rows, returned rows, first and last order date, last change in microseconds.

        One small entry for each month. It bounds the calendar and finds changed partitions without
        scanning Bronze.
        """
        found = storage.list_files(spark, f"{self.root}/_stats")
        text = storage.read_text(spark, f"{self.root}/_stats/{found[-1]}") if found else "[]"
        return {tuple(key): values for key, values in json.loads(text)}

    def _changed_partitions(self, spark: SparkSession, target: str) -> list[tuple]:
        """Bronze partitions with rows newer than ``target``'s mark."""
        return [key for key, values in self._stats(spark).items() if values[-1] > self._marks[target]]

    def _bronze_since(self, spark: SparkSession, target: str) -> DataFrame:
        """Bronze rows newer than ``target``'s mark at the run's start."""
        partitions = self._changed_partitions(spark, target)
        bronze = self.read(spark, "bronze_sales").where(partition_filter(partitions, PARTITIONS))
        return changed_since(bronze, self._marks[target])

    def _load_bronze_sales(self, spark, changes, batch, touched):
        table = self.tables["bronze_sales"]
        upsert_bronze(spark, table, changes, touched=touched, applied=batch)
        self._refresh_stats(spark, touched)

    def _refresh_stats(self, spark, touched):
        """Recompute the stats of the touched partitions; keep the others."""
        fresh = self.read(spark, "bronze_sales").where(partition_filter(touched, PARTITIONS)).groupBy(*PARTITIONS).agg(
            F.count(F.lit(1)), F.sum(is_returned("return_flag").cast("bigint")),
            F.min("order_date").cast("string"), F.max("order_date").cast("string"),
            F.max(F.unix_micros("modified_ts"))).collect()
        stats = {k: v for k, v in self._stats(spark).items() if k not in set(touched)}
        stats |= {tuple(r)[:len(PARTITIONS)]: list(r)[len(PARTITIONS):] for r in fresh}
        number = len(storage.list_files(spark, f"{self.root}/_stats")) + 1
        storage.publish_text(spark, f"{self.root}/_stats/{number:012d}", json.dumps(list(stats.items())))

    def partition_stats(self, spark: SparkSession) -> DataFrame:
        rows = [(*key, *values) for key, values in self._stats(spark).items()]
        raw = spark.createDataFrame(rows, "order_year int, order_month int, rows long, returned long, "
                                          "first_order_date string, last_order_date string, micros long")
        return raw.withColumn("last_modified_ts", F.timestamp_micros("micros")).select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.BRONZE_PARTITION_STATS.fields])

    def _load_order_return(self, spark, changes, batch, touched):
        rows = gold.order_return_rows(self._bronze_since(spark, "order_return"))
        table = self.tables["order_return"]
        if not table.exists(spark):
            table.overwrite_partitions(rows)
        else:
            upsert_partitioned(spark, table, rows, gold.order_return_update())

    def _changed_labels(self, spark: SparkSession, targets: list[str]) -> DataFrame:
        """Label combinations of the Bronze rows newer than any target's mark, and when each was last written.

        Changed rows are read once for all keyed dimensions.
        """
        oldest = min(targets, key=self._marks.get)
        return self._bronze_since(spark, oldest).groupBy(*LABELS).agg(F.max("modified_ts").alias("modified_ts")).persist()

    def _keyed_dimension(self, spark, name, keys, id_col, batch):
        table = self.tables[name]
        changed = changed_since(self._labels, self._marks[name])
        table.overwrite(spark, gold.touch_or_insert(table.read(spark), changed, keys, id_col, batch))

    def _load_dim_order_priority(self, spark, changes, batch, touched):
        self._keyed_dimension(spark, "dim_order_priority", ["order_priority"], "order_priority_id", batch)

    def _load_dim_ship_mode(self, spark, changes, batch, touched):
        self._keyed_dimension(spark, "dim_ship_mode", ["ship_mode"], "ship_mode_id", batch)

    def _load_dim_product(self, spark, changes, batch, touched):
        self._keyed_dimension(spark, "dim_product", ["product_category", "product"], "product_id", batch)

    def _load_dim_date(self, spark, changes, batch, touched):
        stats = self._stats(spark).values()
        dates = [dt.date.fromisoformat(v) for values in stats for v in values[2:4] if v]
        bounds = (min(dates), max(dates)) if dates else (None, None)
        # The log keeps each calendar's bounds, so one that would come out the same is left alone.
        done = storage.list_files(spark, self._step_log("dim_date"))
        if not done or storage.read_text(spark, f"{self._step_log('dim_date')}/{done[-1]}") != str(bounds):
            self.tables["dim_date"].overwrite(spark, gold.calendar(spark, *bounds))
        return str(bounds)

    def _load_dim_customer(self, spark, changes, batch, touched):
        source = gold.customer_source(self._bronze_since(spark, "dim_customer"))
        gold.upsert_customers(spark, self.tables["dim_customer"], source, batch)

    def _load_fact_sales(self, spark, changes, batch, touched):
        table = self.tables["fact_sales"]
        # Looked up once for both the fact and the report of rows that miss a lookup.
        # Only columns that one of them takes are kept.
        rows = self._bronze_since(spark, "fact_sales").drop("aging", "return_flag", *schemas.CUSTOMER_ATTRIBUTES)
        looked = gold.look_up_star_keys(rows, self.read(spark, "dim_product"),
                                        self.read(spark, "dim_ship_mode"), self.read(spark, "dim_order_priority"))
        looked.persist()
        try:
            res = gold.split_by_keys(looked)
            rows = gold.fact_rows(res.resolved, batch)
            if not table.exists(spark):
                # Read from Bronze's months and joined with small dimensions, a task still holds few months.
                table.overwrite_partitions(rows, by_partition=True)
            else:
                upsert_partitioned(spark, table, rows, gold.fact_update(),
                                   touched=self._changed_partitions(spark, "fact_sales"))
            (res.unresolved.select("order_year", "order_month", "order_id", "product_category", "product",
                                   "ship_mode", "order_priority", "missing_product", "missing_ship_mode",
                                   "missing_priority")
             .write.mode("overwrite").parquet(self.report_path(batch, "unresolved_fact_rows")))
        finally:
            looked.unpersist()


def build(spark: SparkSession, root: str, data_dir: str, batch_ts) -> Warehouse:
    """A warehouse seeded with the stored dimensions and loaded with one landing."""
    wh = Warehouse(root)
    wh.seed(spark, StoredDimensions.from_dir(spark, data_dir))
    wh.load_batch(spark, Landing.from_dir(spark, data_dir), batch_ts)
    return wh


def empty_landing(spark: SparkSession) -> Landing:
    return Landing(spark.createDataFrame([], schemas.SALES_ROWS),
                   spark.createDataFrame([], schemas.RETURN_ROWS))
