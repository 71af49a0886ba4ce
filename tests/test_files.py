"""Reading real CSV files agrees with parsing their lines."""
from starmart.sources import  landing, storage
from starmart.sources.storage import list_dirs


def write_files(spark, lines, folder):
    """Write each file's lines, in line order, as one text file per file name."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(folder))


def test_larger_tables_get_more_shuffle_partitions(spark, work, monkeypatch):
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.range(1000).selectExpr("cast(id as string) order_id").write.parquet(f"{work}/sales_rows.parquet")
    try:
        assert landing.sales_rows(spark, work).repartition("order_id").count() == 1000
        assert spark.conf.get(first, None) is None
        monkeypatch.setattr(landing, "_BYTES_OF_PARTITION", 100)
        landing.sales_rows(spark, work)
        assert int(spark.conf.get(first)) >= storage.size(spark, f"{work}/sales_rows.parquet") / 100 > 8
    finally:
        spark.conf.unset(first)
