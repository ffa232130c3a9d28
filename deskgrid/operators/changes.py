"""Bulk row changes as pure DataFrame transformations.

Parquet tables are immutable, so a change returns a new version of the table:

* ``append_rows`` fills column defaults and the UTC day of published fact tables,
  and unions the new rows by name;
* ``update_rows`` applies the last change per key (by a request order) with an
  aggregation and a left join, taking the new value on matched rows (a NULL
  in a change is written), and stamps ``updated_at`` on changed rows the way
  the stored tables' triggers do;
* ``delete_rows`` removes rows by key with an anti join; ``delete_where``
  removes rows whose predicate is true (a NULL predicate keeps the row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskgrid.functions.expressions import DAY_OF


def append_rows(table: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """``table`` with ``rows`` added; columns missing from ``rows`` take a default or NULL.

    A missing day partition column is the UTC day of its time column, so that
    range filters find the new rows.
    """
    days = {day: F.to_date(time) for time, day in DAY_OF.items() if time in rows.columns}
    defaults = days | (defaults or {})
    filled = rows
    for field in table.schema.fields:
        if field.name not in filled.columns:
            filled = filled.withColumn(field.name, defaults.get(field.name, F.lit(None)).cast(field.dataType))
    return table.unionByName(filled.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields]))


def latest_change(changes: DataFrame, key: list[str], columns: list[str], order: str | None = None) -> DataFrame:
    """One row per key: the values of its last change (by ``order``, else any one)."""
    order_col = F.col(order) if order else F.lit(0)
    return changes.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), order_col).alias("_change")
    ).select(*key, *[F.col(f"_change.{c}").alias(f"_new_{c}") for c in columns])


def update_rows(
    table: DataFrame,
    changes: DataFrame,
    key: list[str],
    columns: list[str],
    order: str | None = None,
    stamp: Column | None = None,
) -> DataFrame:
    """``table`` with ``columns`` overwritten by the last change of each matching key.

    A NULL in a change is written as NULL. With ``stamp``, matched rows get
    ``updated_at = stamp``.
    """
    latest = latest_change(changes, key, columns, order).withColumn("_matched", F.lit(True))
    joined = table.join(latest, key, "left")
    out = []
    for field in table.schema.fields:
        c = F.col(field.name)
        if field.name in columns:
            c = F.when(F.col("_matched"), F.col(f"_new_{field.name}")).otherwise(c)
        elif stamp is not None and field.name == "updated_at":
            c = F.when(F.col("_matched"), stamp).otherwise(c)
        out.append(c.cast(field.dataType).alias(field.name))
    return joined.select(*out)


def delete_rows(table: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """``table`` without the rows whose key appears in ``keys``."""
    return table.join(keys.select(*key).distinct(), key, "left_anti")


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """``table`` without rows where ``predicate`` is true; NULL keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))
