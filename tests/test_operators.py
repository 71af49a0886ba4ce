"""Keyed upsert, latest row per key and dense surrogate keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.dedup import latest_per_key
from starmart.operators.keys import assign_dense_keys
from starmart.operators.merge import merge, src


def test_merge_update_insert_keep(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")],
                                   "k int, v string, w string")
    source = spark.createDataFrame([(1, None), (3, "c"), (None, "n2")], "k int, v string")
    out = merge(target, source, ["k"], update={"v": src("v")}, insert={"w": F.lit("new")})
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([
        (1, None, "x"),      # an update to NULL wins
        (2, "b", "y"),       # target-only rows stay
        (3, "c", "new"),     # source-only rows are inserted
        (None, "n2", "z"),   # NULL keys match NULL keys
    ], key=repr)


@pytest.mark.parametrize("key", [1, 9, None])
def test_merge_refuses_repeated_source_keys(spark, key):
    target = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(key, "b"), (2, "c"), (key, "d")], "k int, v string")
    with pytest.raises(Exception, match="several source rows for one key"):
        merge(target, source, ["k"], update={"v": src("v")}).collect()


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([
        ("k1", 1, None, "a"), ("k1", 1, dt.date(2021, 1, 1), "b"), ("k1", 0, dt.date(2030, 1, 1), "z"),
        ("k2", None, None, "q"), ("k2", None, None, "r"), (None, 5, None, "n")],
        "key string, t int, d date, s string")
    for hot in (True, False):
        out = {r.key: (r.t, r.d, r.s) for r in latest_per_key(df, ["key"], ["t", "d"], hot_keys=hot).collect()}
        assert out == {"k1": (1, dt.date(2021, 1, 1), "b"), "k2": (None, None, "r"), None: (5, None, "n")}


def test_dense_keys_follow_byte_order_whatever_the_split(spark):
    # Made-up labels mixing case, blanks and non-Latin letters.
    names = ["b", "B", "a ", "a", "Ä", "z", "é", "A", "standard class", "Standard Class"]
    expected = {n: 100 + i for i, n in enumerate(sorted(names, key=lambda s: s.encode()), start=1)}
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(n,) for n in names], "label string").repartition(parts)
        got = {r.label: r.id for r in assign_dense_keys(df, ["label"], 100, "id").collect()}
        assert got == expected


def test_changed_since_is_strict(spark):
    from starmart.operators.incremental import changed_since, high_water_mark
    mark = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, mark), (2, mark + dt.timedelta(microseconds=1)), (3, None)],
                               "id int, modified_ts timestamp")
    assert [r.id for r in changed_since(df, mark).collect()] == [2]
    assert high_water_mark(df.where("id = 3")) == high_water_mark(df.limit(0))


def test_rewrites_keep_two_versions(spark, work):
    from starmart.sources import storage
    from starmart.sources.tables import Table
    table = Table("t", f"{work}/t", spark.createDataFrame([], "x int").schema, ("x",))
    for i in range(4):
        table.overwrite(spark, spark.createDataFrame([(i,)], "x int"))
    assert storage.list_dirs(spark, table.path) == ["version-00000003", "version-00000004"]
    assert [r.x for r in table.read(spark).collect()] == [3]
