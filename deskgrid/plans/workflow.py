"""The whole booking workflow replayed in time: requests, approval decisions and cancellations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.functions.expressions import is_value
from deskgrid.functions.vocabulary import (
    APPROVED,
    BOOKING_CREATED,
    BOOKING_FAILED,
    CANCELLED,
    NOT_APPROVED,
    PENDING,
    REJECTED,
    ROOM_NOT_FOUND,
    ROOM_UNAVAILABLE,
    SLOT_TAKEN,
    VIP,
    WAITING_FOR_APPROVAL,
)
from deskgrid.operators.admission import CELL, TAKEN, classify
from deskgrid.operators.replay import LAST, NEVER, replay_in_order
from deskgrid.sources.sinks import publish, read_published
from deskgrid.sources.tables import Tables, load_tables


def _moment(time: str) -> Column:
    return F.coalesce(F.unix_micros(time), F.lit(LAST))


def replay_bookings(tables: Tables, cell: int = CELL) -> DataFrame:
    """``(booking_id, outcome, booking_status, decided)`` for every booking, replayed into an empty store.

    Each booking is requested at its created_at, decided on at its approval
    row's approval_time, and cancelled at its updated_at if its status is
    Cancelled. All this happens in order of time, unknown times last; at one
    moment requests come before decisions and these before cancellations.

    A request goes through the checks of admission against the bookings that
    are Approved at that moment. Accepted ones are Approved, or Pending in a
    VIP room until decided. Approval doesn't look for conflicts again, and a
    cancelled booking's time is free again. Decisions and cancellations that
    find the booking missing or in another status do nothing.
    ``booking_status`` is the last status, NULL for refused requests;
    ``decided`` tells whether the approval row's decision took effect.
    """
    requests = tables.bookings.select(
        F.col("booking_id").alias("request_id"), "employee_id", "room_id", "start_time", "end_time",
        F.col("created_at").alias("clock"), _moment("updated_at").alias("changed"),
        is_value("booking_status", CANCELLED).alias("withdrawn"),
    )
    decisions = tables.booking_approvals.where(F.col("approval_status").isin(APPROVED, NOT_APPROVED)).select(
        F.col("booking_id").alias("request_id"), (F.col("approval_status") == APPROVED).alias("approves"), _moment("approval_time").alias("judged")
    )
    vip = F.col("kind") == "vip"
    # What happens to a request, should it be accepted. An event before the request finds no booking.
    asked = _moment("clock")
    cancelled = F.when(F.col("withdrawn") & (F.col("changed") >= asked), F.col("changed")).otherwise(NEVER)
    decided = F.coalesce(vip & (F.col("judged") >= asked) & (F.col("judged") <= F.col("cancelled")), F.lit(False))
    approved = F.when(F.col("decided") & F.col("approves"), F.col("judged")).otherwise(NEVER)
    rejected = F.col("decided") & ~F.col("approves")
    holds = ~vip | (F.col("approved") != NEVER)
    fate = (
        classify(requests, tables.rooms, tables.employees)
        .join(decisions, "request_id", "left")
        .withColumn("asked", asked)
        .withColumn("cancelled", cancelled)
        .withColumn("decided", decided)
        .withColumn("approved", approved)
        .withColumn(
            "status",
            F.when(rejected, REJECTED).when(F.col("cancelled") != NEVER, CANCELLED).when(holds, APPROVED).otherwise(PENDING),
        )
    )
    bookable = fate.where(F.col("static").isNull() & F.col("kind").isin("vip", "sweep")).select(
        "request_id", "room_id", F.unix_micros("start_time").alias("s"), F.unix_micros("end_time").alias("e"), "known",
        (~vip).alias("at_once"), "asked", "approved", F.when(holds, F.col("cancelled")).otherwise(NEVER).alias("cancelled"),
    )
    outcome = (
        F.when(F.col("static").isNotNull(), F.col("static"))
        .when(F.col("kind") == "unknown_room", ROOM_NOT_FOUND)
        .when(F.col("kind") == "disabled", ROOM_UNAVAILABLE)
        .when(F.col("decision") == TAKEN, SLOT_TAKEN)
        .when(~F.col("known"), BOOKING_FAILED)
        .otherwise(BOOKING_CREATED)
    )
    judged = fate.join(replay_in_order(bookable, cell), "request_id", "left").withColumn("outcome", outcome)
    created = F.col("outcome") == BOOKING_CREATED
    return judged.select(
        F.col("request_id").alias("booking_id"), "outcome", F.when(created, F.col("status")).alias("booking_status"),
        (created & F.col("decided")).alias("decided"),
    )


def replayed_tables(outcomes: DataFrame, tables: Tables) -> tuple[DataFrame, DataFrame]:
    """The bookings that ``replay_bookings`` accepted, with their last status, and their approval rows.

    Only cancelled bookings keep a cancellation reason. Every accepted booking
    of a VIP room has an approval row: the stored one if its decision took
    effect, else one that waits.
    """
    accepted = outcomes.where(F.col("outcome") == BOOKING_CREATED).select("booking_id", F.col("booking_status").alias("status"), "decided")
    bookings = tables.bookings.join(accepted, "booking_id").withColumn("booking_status", F.col("status")).withColumn(
        "cancellation_reason", F.when(F.col("status") == CANCELLED, F.col("cancellation_reason"))
    )
    vip_rooms = tables.rooms.where(F.col("room_type") == VIP).select("room_id")
    queued = bookings.join(vip_rooms, "room_id", "left_semi").select("booking_id", "decided")
    kept = lambda name: F.when(F.col("decided"), F.col(name)).alias(name)
    approvals = queued.join(tables.booking_approvals, "booking_id", "left").select(
        "booking_id", kept("approved_by"),
        F.when(F.col("decided"), F.col("approval_status")).otherwise(WAITING_FOR_APPROVAL).alias("approval_status"),
        kept("approval_reason"), kept("approval_time"),
    )
    return bookings.select(tables.bookings.columns), approvals


def replay_bookings_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replay the stored bookings; write outcomes, bookings and approval rows; return the outcomes."""
    tables = load_tables(spark, folder)
    written = publish(spark, {"booking_outcomes": replay_bookings(tables)}, out, purpose="workflow")
    outcomes = read_published(spark, written, "booking_outcomes")
    bookings, approvals = replayed_tables(outcomes, tables)
    publish(spark, {"bookings": bookings, "booking_approvals": approvals}, written)
    return outcomes.select("booking_id", "outcome", "booking_status")
