"""Booking state transitions in bulk: cancellations and approval decisions.

Requests carry a ``request_id`` (arrival order). Checks run in the service's
order and the first failure gives the outcome. Several requests may target
one booking: the first request that passes every check wins, and later ones
that get as far as the status check fail there, because the winner has
already moved the booking on. Requests that fail a check change nothing.
The winners are found with one aggregation per booking, so a booking with
many requests is never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskgrid.functions.expressions import as_utc, is_value
from deskgrid.functions.vocabulary import (
    APPROVE_UNAUTHORIZED,
    APPROVED,
    BOOKING_APPROVED,
    BOOKING_CANCELLED,
    BOOKING_NOT_FOUND,
    BOOKING_REJECTED,
    CANCEL_REASON_REQUIRED,
    CANCEL_UNAUTHORIZED,
    CANCELLED,
    CANNOT_CANCEL,
    DECISION_REQUIRED,
    NOT_APPROVED,
    ONLY_PENDING,
    PENDING,
    REJECTED,
)
from deskgrid.operators.changes import update_rows
from deskgrid.plans.permissions import employee_roles
from deskgrid.sources.tables import Tables


def _found(tables: Tables) -> DataFrame:
    """Bookings that a lookup finds: the booker and the room both exist."""
    return (
        tables.bookings.join(tables.employees.select("employee_id"), "employee_id", "left_semi")
        .join(tables.rooms.select("room_id"), "room_id", "left_semi")
        .select("booking_id", F.col("employee_id").alias("_owner"), F.col("booking_status").alias("_status"))
    )


def _first_winner(checked: DataFrame, valid: F.Column) -> DataFrame:
    winners = checked.where(valid).groupBy("booking_id").agg(F.min("request_id").alias("_winner"))
    return checked.join(winners, "booking_id", "left")


def cancel_bookings(tables: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, Tables]:
    """Cancel bookings on request.

    ``requests`` has ``request_id, booking_id, employee_id, reason``. Checks:
    reason given; booking found; status Pending or Approved; requester is the
    owner or an Admin. The booking becomes Cancelled with the reason and
    ``updated_at = as_of``; its approval row is untouched. Returns
    ``(outcomes(request_id, booking_id, outcome), new_tables)``.
    """
    clock = F.lit(as_utc(as_of))
    admins = employee_roles(tables).where("is_admin").select("employee_id", F.lit(True).alias("_admin"))
    r = requests.join(_found(tables), "booking_id", "left").join(admins, "employee_id", "left")
    cancellable = is_value("_status", PENDING) | is_value("_status", APPROVED)
    allowed = F.coalesce(F.col("employee_id") == F.col("_owner"), F.lit(False)) | F.coalesce(F.col("_admin"), F.lit(False))
    valid = F.col("reason").isNotNull() & F.col("_owner").isNotNull() & cancellable & allowed
    checked = _first_winner(r, valid)
    outcome = (
        F.when(F.col("reason").isNull(), F.lit(CANCEL_REASON_REQUIRED))
        .when(F.col("_owner").isNull(), F.lit(BOOKING_NOT_FOUND))
        .when(~cancellable, F.lit(CANNOT_CANCEL))
        .when(F.col("_winner").isNotNull() & (F.col("request_id") > F.col("_winner")), F.lit(CANNOT_CANCEL))
        .when(~allowed, F.lit(CANCEL_UNAUTHORIZED))
        .otherwise(F.lit(BOOKING_CANCELLED))
    )
    outcomes = checked.select("request_id", "booking_id", outcome.alias("outcome"))
    won = checked.where(F.col("request_id") == F.col("_winner")).select(
        "booking_id", F.lit(CANCELLED).alias("booking_status"), F.col("reason").alias("cancellation_reason")
    )
    bookings = update_rows(tables.bookings, won, ["booking_id"], ["booking_status", "cancellation_reason"], stamp=clock)
    return outcomes, tables.with_tables(bookings=bookings)


def decide_bookings(tables: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, Tables]:
    """Approve or reject Pending bookings on request.

    ``requests`` has ``request_id, booking_id, approver_id, is_approved,
    reason``. Checks: approver holds Admin; decision and reason given;
    booking found; booking Pending. The booking becomes Approved or Rejected
    with ``updated_at = as_of``; its existing approval row becomes Approved or
    Not Approved with approver, reason and ``as_of``. Returns
    ``(outcomes(request_id, booking_id, outcome), new_tables)``.
    """
    clock = F.lit(as_utc(as_of))
    admins = employee_roles(tables).where("is_admin").select(F.col("employee_id").alias("approver_id"), F.lit(True).alias("_admin"))
    r = requests.join(_found(tables), "booking_id", "left").join(admins, "approver_id", "left")
    is_admin = F.coalesce(F.col("_admin"), F.lit(False))
    complete = F.col("is_approved").isNotNull() & F.col("reason").isNotNull()
    pending = is_value("_status", PENDING)
    valid = is_admin & complete & F.col("_owner").isNotNull() & pending
    checked = _first_winner(r, valid)
    outcome = (
        F.when(~is_admin, F.lit(APPROVE_UNAUTHORIZED))
        .when(~complete, F.lit(DECISION_REQUIRED))
        .when(F.col("_owner").isNull(), F.lit(BOOKING_NOT_FOUND))
        .when(~pending, F.lit(ONLY_PENDING))
        .when(F.col("_winner").isNotNull() & (F.col("request_id") > F.col("_winner")), F.lit(ONLY_PENDING))
        .when(F.col("is_approved"), F.lit(BOOKING_APPROVED))
        .otherwise(F.lit(BOOKING_REJECTED))
    )
    outcomes = checked.select("request_id", "booking_id", outcome.alias("outcome"))
    won = checked.where(F.col("request_id") == F.col("_winner"))
    booking_changes = won.select(
        "booking_id", F.when(F.col("is_approved"), F.lit(APPROVED)).otherwise(F.lit(REJECTED)).alias("booking_status")
    )
    approval_changes = won.select(
        "booking_id",
        F.col("approver_id").cast("long").alias("approved_by"),
        F.when(F.col("is_approved"), F.lit(APPROVED)).otherwise(F.lit(NOT_APPROVED)).alias("approval_status"),
        F.col("reason").alias("approval_reason"),
        clock.alias("approval_time"),
    )
    bookings = update_rows(tables.bookings, booking_changes, ["booking_id"], ["booking_status"], stamp=clock)
    approvals = update_rows(
        tables.booking_approvals, approval_changes, ["booking_id"],
        ["approved_by", "approval_status", "approval_reason", "approval_time"],
    )
    return outcomes, tables.with_tables(bookings=bookings, booking_approvals=approvals)
