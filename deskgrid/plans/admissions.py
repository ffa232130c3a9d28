"""Bulk booking admission: replay requests through the admission rules.

``admit_bookings`` decides every request (see ``operators.admission``);
``admitted_tables`` turns the accepted ones into booking rows with new ids
and secrets, and approval-queue rows for VIP rooms. ``run_admissions``
materialises the decisions once and derives every output from that copy,
so the tables and the outcome list always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.functions.vocabulary import BOOKING_CREATED, WAITING_FOR_APPROVAL
from deskgrid.operators.admission import decide
from deskgrid.operators.ids import dense_ids, next_id
from deskgrid.plans.bookings import booking_conflicts, secret_for
from deskgrid.sources.sinks import publish, read_published
from deskgrid.sources.tables import Tables

REQUEST_COLUMNS = ["request_id", "employee_id", "room_id", "start_time", "end_time", "clock"]


def admit_bookings(requests: DataFrame, tables: Tables, store: DataFrame | None = None) -> DataFrame:
    """``(request_id, outcome, booking_status, approval_status)`` per request.

    ``requests`` has ``request_id, employee_id, room_id, start_time,
    end_time, clock``. With ``store`` (existing bookings), its Approved
    bookings block overlapping requests as if accepted before all of them.
    """
    req = requests.select(*REQUEST_COLUMNS)
    blocked = None
    if store is not None:
        probes = req.select(
            "request_id", "room_id", "start_time", "end_time", F.lit(None).cast("long").alias("exclude_booking_id")
        )
        blocked = booking_conflicts(probes, store, id_col="request_id").where("has_conflict").select("request_id")
    return decide(req, tables.rooms, tables.employees, blocked)


def admitted_tables(
    decisions: DataFrame, requests: DataFrame, first_id: int, key: str
) -> tuple[DataFrame, DataFrame]:
    """New booking rows and VIP approval-queue rows for the accepted requests.

    Ids are dense from ``first_id`` in request order; each booking gets the
    repeatable secret of its new id under ``key``; created_at and updated_at
    are the request's clock.
    """
    accepted = decisions.where(F.col("outcome") == BOOKING_CREATED).join(
        requests.select(*REQUEST_COLUMNS), "request_id"
    )
    numbered = dense_ids(accepted, [F.col("request_id").asc()], start=int(first_id), name="booking_id")
    bookings = numbered.select(
        "booking_id",
        "employee_id",
        "room_id",
        "start_time",
        "end_time",
        "booking_status",
        secret_for(F.col("booking_id"), key).alias("secret_number"),
        F.lit(None).cast("string").alias("cancellation_reason"),
        F.col("clock").alias("created_at"),
        F.col("clock").alias("updated_at"),
        "request_id",
    )
    approvals = bookings.join(
        decisions.where(F.col("approval_status") == WAITING_FOR_APPROVAL).select("request_id"), "request_id", "left_semi"
    ).select(
        "booking_id",
        F.lit(None).cast("long").alias("approved_by"),
        F.lit(WAITING_FOR_APPROVAL).alias("approval_status"),
        F.lit(None).cast("string").alias("approval_reason"),
        F.lit(None).cast("timestamp").alias("approval_time"),
    )
    return bookings.drop("request_id"), approvals


def run_admissions(
    spark: SparkSession,
    requests: DataFrame,
    tables: Tables,
    key: str,
    store: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """Decide, write outcomes, new bookings and approval rows; return the outcomes.

    The decisions are written first and read back, so every derived table
    comes from one materialised result and the long plan is cut there.
    """
    decisions = admit_bookings(requests, tables, store)
    folder = publish(spark, {"admission_outcomes": decisions}, out, purpose="admissions")
    decided = read_published(spark, folder, "admission_outcomes")
    first = 1 if store is None else next_id(store, "booking_id")
    bookings, approvals = admitted_tables(decided, requests, first, key)
    publish(spark, {"bookings": bookings, "booking_approvals": approvals}, folder)
    return decided
