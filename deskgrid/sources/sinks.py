"""Publishing tables to folders.

Results and new table versions are written to a new folder - by default a
fresh subfolder of the shared ``spark.checkpoint.dir`` - and never over an
existing path, so a failed or repeated run cannot damage what it read.
Fact tables are partitioned by their UTC day so that later range filters
and retention prune whole folders; rows without a day go to Spark's default
NULL partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.session import fresh_folder
from deskgrid.sources.schemas import DAY_PARTITIONS, PRIMARY_KEYS, SCHEMAS, published_schema
from deskgrid.sources.tables import Tables, load_tables

# Tables whose exact repeats are written once (their rows share the key when repeated).
REPEATING_TABLES = ("room_access_log", "system_logs")


def publish(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    out: str | None = None,
    purpose: str = "tables",
    partition_days: bool = False,
    fmt: str = "parquet",
) -> str:
    """Write each frame to ``<folder>/<name>`` and return the folder.

    ``fmt`` is any Spark file format (parquet by default; json for results
    handed to other systems). With ``partition_days`` the fact tables are
    partitioned by their UTC day.
    """
    folder = (out or fresh_folder(spark, purpose)).rstrip("/")
    for name, df in frames.items():
        writer_df = df
        if partition_days and name in DAY_PARTITIONS:
            part, source = DAY_PARTITIONS[name]
            # Range-partition on (day, key) so each task holds a few whole or
            # partial days: few files per day, and a hot day is still split.
            key = [F.col(k) for k in PRIMARY_KEYS[name]]
            writer_df = df.withColumn(part, F.to_date(source)).repartitionByRange(F.col(part), *key)
            writer_df.write.mode("errorifexists").partitionBy(part).format(fmt).save(f"{folder}/{name}")
        else:
            writer_df.write.mode("errorifexists").format(fmt).save(f"{folder}/{name}")
    return folder


def read_published(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A published table; stored tables are read with their fixed schema (empty ones too)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(published_schema(name))
    return reader.format(fmt).load(f"{folder.rstrip('/')}/{name}")


def write_tables(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Publish all conformed tables and report ``(table_name, rows_written)``.

    Exact repeats of the log tables are written once. The counts are read
    back from the written folders, so they describe what landed on storage.
    """
    frames = {}
    for name, df in tables.items():
        frames[name] = df.dropDuplicates(list(PRIMARY_KEYS[name])) if name in REPEATING_TABLES else df
    folder = publish(spark, frames, out, purpose="published", partition_days=True)
    parts = [
        read_published(spark, folder, name)
        .agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
        .select(F.lit(name).alias("table_name"), "rows_written")
        for name in frames
    ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def write_tables_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return write_tables(spark, load_tables(spark, folder), out)
