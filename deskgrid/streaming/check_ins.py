"""Door check-in validation on a stream.

Each attempt is validated once, against the bookings and rooms tables as they
stand (a stream-static join). Valid attempts are then copied from the outcomes
to a new access log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskgrid.functions.vocabulary import ACCESS_RECORDED
from deskgrid.plans.access import verify_access
from deskgrid.sources.tables import Tables
from deskgrid.streaming.sinks import append_stream


def check_ins(attempts: DataFrame, tables: Tables, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the outcome of each of a stream of ``(access_log_id, booking_id, secret_number, access_time)``.

    An ``access_log_id`` that came before adds nothing.
    """
    checked = verify_access(attempts.dropDuplicates(["access_log_id"]), tables)
    return append_stream(checked.withColumn("access_date", F.to_date("access_time")), sink, checkpoint, "access_date", trigger)


def log_check_ins(outcomes: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the valid attempts among a stream of ``outcomes`` to the access log at ``sink``."""
    valid = outcomes.where(F.col("outcome") == ACCESS_RECORDED).select("access_log_id", "booking_id", "access_time", "access_date")
    return append_stream(valid, sink, checkpoint, "access_date", trigger)
