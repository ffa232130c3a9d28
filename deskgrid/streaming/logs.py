"""Audit-event ingestion from a stream.

Events with both an action and a user land in a table partitioned by UTC
day; the rest go to a quarantine with the reason. A ``log_id`` that a table
already holds - from the same micro-batch or any earlier one - adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskgrid.functions.expressions import null_if_empty
from deskgrid.functions.vocabulary import LOG_FIELDS_REQUIRED
from deskgrid.streaming.sinks import append_stream

LOG_COLUMNS = ["log_id", "action", "user_id", "timestamp", "details"]


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events as they came, split into (accepted with log_date, quarantined with outcome). An empty action is none."""
    events = events.select(*LOG_COLUMNS, F.to_date("timestamp").alias("log_date"))
    complete = null_if_empty("action").isNotNull() & F.col("user_id").isNotNull()
    accepted = events.where(complete)
    quarantined = events.where(~complete).withColumn("outcome", F.lit(LOG_FIELDS_REQUIRED))
    return accepted, quarantined


def ingest_logs(events: DataFrame, sink: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the ingestion of a streaming DataFrame of raw audit events: one query for each of the two tables."""
    accepted, quarantined = split_events(events)
    return [
        append_stream(rows.dropDuplicates(["log_id"]), path, f"{checkpoint}/{name}", "log_date", trigger)
        for name, rows, path in (("accepted", accepted, sink), ("quarantined", quarantined, quarantine))
    ]
