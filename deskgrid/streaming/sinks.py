"""Exactly-once appends of a stream to a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Files that a micro-batch writes for one day at most, and so the tasks that share a busy day.
FILES_A_DAY = 4


def append_stream(rows: DataFrame, sink: str, checkpoint: str, day: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of rows to the table at ``sink``, in folders by ``day`` if given.

    Spark lists the files of each finished micro-batch in the table itself, so
    a micro-batch that runs again adds nothing, files of a failed one are never
    read, and no earlier rows have to be. Read the table as a whole: its day
    folders on their own don't show which files count.
    """
    if day is not None:
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_A_DAY))
        rows = rows.repartition(day, part)
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if day is not None:
        writer = writer.partitionBy(day)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def follow(spark: SparkSession, sink: str) -> DataFrame:
    """The rows that ``append_stream`` has written to ``sink`` and will write, as a stream of its own."""
    return spark.readStream.schema(spark.read.parquet(sink).schema).parquet(sink)
