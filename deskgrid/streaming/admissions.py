"""Booking admission on a stream, in arrival order.

Order-free checks are stream-static joins. Requests of normal, enabled
rooms that pass them are grouped by room and decided by
``applyInPandasWithState``: the state of a room is the time its accepted
Approved bookings cover, kept as disjoint segments in two sorted arrays
(touching bookings merge into one segment), so a request accepted in an
earlier micro-batch blocks overlapping later ones. Within a micro-batch a room's
requests are swept in ``request_id`` order. Outcomes keep their request's
columns; new bookings and approval-queue rows follow them as streams.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from deskgrid.functions.vocabulary import (
    APPROVED,
    BOOKING_CREATED,
    BOOKING_FAILED,
    PENDING,
    ROOM_NOT_FOUND,
    ROOM_UNAVAILABLE,
    SLOT_TAKEN,
    WAITING_FOR_APPROVAL,
)
from deskgrid.operators.admission import ACCEPT, TAKEN, classify, sweep
from deskgrid.plans.bookings import secret_for
from deskgrid.session import ship_by_value
from deskgrid.sources.tables import Tables
from deskgrid.streaming.sinks import append_stream

STATE_SCHEMA = "starts array<long>, ends array<long>"
# Columns that may be null travel as text, since pandas would turn such numbers into floats.
SWEPT_SCHEMA = "request_id long, room_id long, s long, e long, employee_id string, clock string, decision string"
REQUEST = ["request_id", "employee_id", "room_id", "start_time", "end_time", "clock"]

ship_by_value(sys.modules[__name__])


def decide_room(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Sweep one room's requests of a micro-batch against its accepted time."""
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("request_id").sort_values("request_id")
    starts, ends = map(list, state.get) if state.exists else ([], [])
    decided = sweep(list(zip(*(pdf[c].tolist() for c in ("request_id", "s", "e", "known")), strict=True)), starts, ends)
    state.update((starts, ends))
    yield pdf.drop(columns="known").assign(decision=[decision for _, decision in decided])


def decisions(requests: DataFrame, tables: Tables) -> DataFrame:
    """Streaming requests with their ``outcome``, ``booking_status`` and ``approval_status``.

    A ``request_id`` that came before adds nothing: sweeping it again finds its
    time taken or fails as before, so it never changes a room's state.
    """
    c = classify(requests.select(*REQUEST), tables.rooms, tables.employees)
    to_sweep = F.col("static").isNull() & (F.col("kind") == "sweep")
    stateless = c.where(~to_sweep).select(
        *REQUEST,
        F.when(F.col("static").isNotNull(), F.col("static"))
        .when(F.col("kind") == "unknown_room", F.lit(ROOM_NOT_FOUND))
        .when(F.col("kind") == "disabled", F.lit(ROOM_UNAVAILABLE))
        .when(~F.col("known"), F.lit(BOOKING_FAILED))
        .otherwise(F.lit(BOOKING_CREATED))
        .alias("outcome"),
        (F.col("kind") == "vip").alias("vip"),
    )
    swept = (
        c.where(to_sweep)
        .select(
            "request_id", "room_id", F.unix_micros("start_time").alias("s"), F.unix_micros("end_time").alias("e"),
            F.col("employee_id").cast("string"), F.col("clock").cast("string"), "known",
        )
        .groupBy("room_id")
        .applyInPandasWithState(decide_room, SWEPT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
        .select(
            "request_id", F.col("employee_id").cast("long"), "room_id", F.timestamp_micros("s").alias("start_time"),
            F.timestamp_micros("e").alias("end_time"), F.col("clock").cast("timestamp"),
            F.when(F.col("decision") == ACCEPT, F.lit(BOOKING_CREATED))
            .when(F.col("decision") == TAKEN, F.lit(SLOT_TAKEN))
            .otherwise(F.lit(BOOKING_FAILED))
            .alias("outcome"),
            F.lit(False).alias("vip"),
        )
    )
    created = F.col("outcome") == BOOKING_CREATED
    return stateless.unionByName(swept).dropDuplicates(["request_id"]).select(
        *REQUEST,
        "outcome",
        F.when(created, F.when(F.col("vip"), F.lit(PENDING)).otherwise(F.lit(APPROVED))).alias("booking_status"),
        F.when(created & F.col("vip"), F.lit(WAITING_FOR_APPROVAL)).alias("approval_status"),
    )


def admit_stream(requests: DataFrame, tables: Tables, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decide a stream of requests and append them with their outcomes to the table at ``sink``."""
    return append_stream(decisions(requests, tables), sink, checkpoint, trigger=trigger)


def book_admitted(
    outcomes: DataFrame, bookings_sink: str, approvals_sink: str, checkpoint: str, key: str, last_id: int = 0, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Append the bookings and approval-queue rows of a stream of ``outcomes``, with one query for each table.

    A booking's id is its request's plus ``last_id``, the largest booking id
    in use before the stream began, so no counter is shared between tasks.
    """
    booking_id = (F.col("request_id") + last_id).alias("booking_id")
    bookings = outcomes.where(F.col("outcome") == BOOKING_CREATED).select(
        booking_id, "employee_id", "room_id", "start_time", "end_time", "booking_status",
        secret_for(F.col("request_id") + last_id, key).alias("secret_number"),
        F.lit(None).cast("string").alias("cancellation_reason"),
        F.col("clock").alias("created_at"), F.col("clock").alias("updated_at"),
    )
    approvals = outcomes.where(F.col("approval_status") == WAITING_FOR_APPROVAL).select(
        booking_id,
        F.lit(None).cast("long").alias("approved_by"),
        "approval_status",
        F.lit(None).cast("string").alias("approval_reason"),
        F.lit(None).cast("timestamp").alias("approval_time"),
    )
    return [
        append_stream(bookings, bookings_sink, f"{checkpoint}/bookings", trigger=trigger),
        append_stream(approvals, approvals_sink, f"{checkpoint}/approvals", trigger=trigger),
    ]
