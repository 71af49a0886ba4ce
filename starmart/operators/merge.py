"""Keyed upsert (MERGE) as DataFrame transformations.

``merge`` full-outer-joins target and source on null-safe keys and picks each
output column by which side is present: matched rows take the update
expressions, source-only rows the insert expressions, target-only rows stay as
they are. A column is never filled with ``coalesce(source, target)``, so an
update to NULL wins.

``upsert_partitioned`` applies a merge to a table partitioned by columns that
are part of the key: it reads only the partitions the source touches and
overwrites exactly those, leaving every other file alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import Table

_S, _T = "s__", "t__"


def src(column: str) -> Column:
    """A source column inside merge expressions."""
    return F.col(_S + column)


def tgt(column: str) -> Column:
    """A target column inside merge expressions."""
    return F.col(_T + column)


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
          update: Mapping[str, Column | str], insert: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys`` (nulls match nulls).

    ``update`` maps target columns to expressions over ``src``/``tgt`` for
    matched rows; columns it omits keep the target value. ``insert`` maps
    target columns to expressions over ``src`` for new rows; it defaults to
    the same-named source column (NULL if the source has none). Expressions may be SQL
    text, in which source columns begin with ``s__`` and target columns with ``t__``: wide tables are
    planned faster that way. A source
    with two rows of one key stops the merge, as either could win. Returns the target's columns.
    """
    columns = target.columns
    insert = dict(insert or {})
    t = target.selectExpr(*[f"`{c}` AS {_T}{c}" for c in columns], "true AS _in_t")
    by = ", ".join(f"`{k}`" for k in keys)
    single = (f"CASE WHEN _copy = 1 THEN true ELSE "
              f"CAST(raise_error('several source rows for one key ({', '.join(keys)})') AS boolean) END")
    s = (source.selectExpr("*", f"row_number() OVER (PARTITION BY {by} ORDER BY {by}) AS _copy").where(single)
         .selectExpr(*[f"`{c}` AS {_S}{c}" for c in source.columns], "true AS _in_s"))
    joined = t.join(s, F.expr(" AND ".join(f"{_T}{k} <=> {_S}{k}" for k in keys)), "full_outer")
    out = []
    for c in columns:
        new = insert.get(c, _S + c if c in source.columns else "NULL")
        changed = _T + c if c in keys else update.get(c, _T + c)
        if isinstance(new, str) and isinstance(changed, str):
            out.append(F.expr(f"CASE WHEN _in_t IS NULL THEN {new} WHEN _in_s IS NULL THEN {_T}{c} ELSE {changed} END "
                              f"AS `{c}`"))
            continue
        new, changed = (F.expr(e) if isinstance(e, str) else e for e in (new, changed))
        out.append(F.when(F.col("_in_t").isNull(), new).when(F.col("_in_s").isNull(), tgt(c)).otherwise(changed).alias(c))
    return joined.select(*out)


def partition_filter(values: Sequence[tuple], columns: Sequence[str]) -> Column:
    """A null-safe filter on partition columns selecting exactly ``values``.

    Literal predicates on partition columns are applied when the files are
    listed, so unselected partitions are never opened.
    """
    if not values:
        return F.lit(False)
    if any(v is not None and not isinstance(v, int) for row in values for v in row):
        raise TypeError("partition values must be whole numbers or None")
    return F.expr(" OR ".join("(" + " AND ".join(f"`{c}` <=> {'NULL' if v is None else v}"
                                                 for c, v in zip(columns, row)) + ")" for row in values))


def touched_partitions(source: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Distinct partition values of a change set.

    The list is bounded by the number of partitions (year and month pairs), not
    by the number of rows, so it is safe to bring to the driver.
    """
    return [tuple(r) for r in source.select(*columns).distinct().collect()]


def upsert_partitioned(spark: SparkSession, table: Table, source: DataFrame,
                       update: Mapping[str, Column | str], insert: Mapping[str, Column | str] | None = None,
                       touched: list[tuple] | None = None) -> list[tuple]:
    """Merge ``source`` into a partitioned table, rewriting only touched partitions.

    The partition columns must be part of the key, so a key can only match
    inside its own partition. ``touched`` may name the source's partitions when
    they are known; a source row outside them stops the write, as the rows it
    would be merged with were not read. The partitions switch to their new rows
    all at once. Returns the partitions rewritten.
    """
    missing = [c for c in table.partition_by if c not in table.keys]
    if missing:
        raise ValueError(f"partition columns {missing} of {table.name} are not part of its key")
    given = touched is not None
    if not given:
        touched = touched_partitions(source, table.partition_by)
    if not touched:
        return []
    current = table.read(spark).where(partition_filter(touched, table.partition_by))
    merged = merge(current, source, table.keys, update, insert)
    if given:
        # Checked on the rows to write: on source rows, the check would be applied while the source's own
        # partitions are listed, before the source's other filters.
        merged = merged.where(F.when(partition_filter(touched, table.partition_by), True).otherwise(F.raise_error(
            F.lit(f"{table.name}: a source row lies outside the listed partitions")).cast("boolean")))
    table.overwrite_partitions(merged)
    return touched


def upsert_bucketed(spark: SparkSession, table: Table, source: DataFrame, update: Mapping[str, Column | str],
                    insert: Mapping[str, Column | str] | None = None) -> list[int]:
    """Merge ``source`` into a table split by a hash of its keys, rewriting only the parts it touches."""
    # At most as many rows as the table has buckets.
    touched = sorted(r[0] for r in source.select(table.bucket()).distinct().collect())
    if touched:
        table.overwrite_partitions(merge(table.read(spark, touched), source, table.keys, update, insert))
    return touched
