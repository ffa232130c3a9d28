"""Load and conform the twelve stored tables.

Each table is read with its fixed schema. Conforming keeps every row and
column: empty strings become NULL, legacy booking-approval statuses map to
the current names, and nothing is trimmed or re-cased.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskgrid.functions.vocabulary import LEGACY_APPROVAL_STATUSES
from deskgrid.session import use_utc
from deskgrid.sources.schemas import REQUEST_SCHEMAS, SCHEMAS, TABLE_NAMES, published_schema


@dataclass(frozen=True)
class Tables:
    """The conformed reservation tables as lazy DataFrames."""

    employees: DataFrame
    departments: DataFrame
    positions: DataFrame
    assignments: DataFrame
    rooms: DataFrame
    room_amenities: DataFrame
    bookings: DataFrame
    booking_approvals: DataFrame
    room_access_log: DataFrame
    system_logs: DataFrame
    unlock_requests: DataFrame
    access_permissions: DataFrame
    # booking_approvals with approval_status exactly as stored (legacy names kept),
    # for the views that show statuses as stored.
    stored_approvals: DataFrame | None = None

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self) if f.name in SCHEMAS]

    def with_tables(self, **changed: DataFrame) -> "Tables":
        """A copy with some tables replaced, as a write job returns them."""
        return replace(self, **changed)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One stored table read with its fixed schema, not yet conformed.

    ``fmt`` is any file source Spark reads with a schema (parquet, orc, json,
    csv with a header); files are expected at ``<folder>/<name>.<fmt>``.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(table_path(folder, name, fmt))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str]) -> DataFrame:
    """One stored table read over JDBC, cast to its fixed schema (partition options go in ``properties``)."""
    raw = spark.read.jdbc(url, name, properties=properties)
    lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def conform(name: str, df: DataFrame) -> DataFrame:
    """Empty strings to NULL and legacy approval statuses to current names.

    Columns beyond the fixed schema (the day partition of a published table)
    pass through unchanged.
    """
    columns = []
    for field in SCHEMAS[name].fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.nullif(c, F.lit(""))
            if name == "booking_approvals" and field.name == "approval_status":
                mapped = c
                for old, new in LEGACY_APPROVAL_STATUSES.items():
                    mapped = F.when(c == F.lit(old), F.lit(new)).otherwise(mapped)
                c = mapped
        else:
            c = c.cast(field.dataType)
        columns.append(c.alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in SCHEMAS[name].fieldNames()]
    return df.select(*columns, *extra)


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """All twelve conformed tables from a folder of ``<name>.<fmt>`` files."""
    use_utc(spark)
    return tables_from(spark, {name: read_table(spark, folder, name, fmt) for name in TABLE_NAMES})


def read_requests(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``REQUEST_SCHEMAS`` with empty texts, and empty texts in lists, as NULL."""
    df = spark.read.schema(REQUEST_SCHEMAS[name]).parquet(table_path(folder, name))
    empty = {
        "string": lambda c: F.nullif(F.col(c), F.lit("")),
        "array<string>": lambda c: F.transform(c, lambda x: F.nullif(x, F.lit(""))),
    }
    return df.select(*[empty[kind](c).alias(c) if kind in empty else F.col(c) for c, kind in df.dtypes])


def load_published(spark: SparkSession, folder: str) -> Tables:
    """Conformed tables from a folder written by ``write_tables``.

    Fact tables keep their day partition column, and range filters on their
    time column also constrain that day, so reports read only the days of
    their range.
    """
    raw = {
        name: spark.read.schema(published_schema(name)).parquet(f"{folder.rstrip('/')}/{name}") for name in TABLE_NAMES
    }
    return tables_from(spark, raw)


def tables_from(spark: SparkSession, raw: dict[str, DataFrame]) -> Tables:
    """Conformed tables from already-read stored tables (files, JDBC or anything else)."""
    use_utc(spark)
    conformed = {name: conform(name, raw[name]) for name in TABLE_NAMES}
    return Tables(**conformed, stored_approvals=conform_text_only("booking_approvals", raw["booking_approvals"]))


def conform_text_only(name: str, df: DataFrame) -> DataFrame:
    """Empty strings to NULL, with status values left exactly as stored."""
    return df.select(
        *[
            (F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, StringType) else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in SCHEMAS[name].fields
        ]
    )


def row_counts(tables: Tables) -> DataFrame:
    """``(table_name, row_count)``: rows as read, exact repeats included."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_tables_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job: load every table and report the rows read per table."""
    return row_counts(load_tables(spark, folder))
