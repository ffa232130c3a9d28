"""The booking workflow against a replay of one event at a time, and spans of double bookings."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

import deskgrid.plans as plans_package
from builders import rows, t, tables
from conftest import data_root
from deskgrid.functions import vocabulary as V
from deskgrid.operators.running import with_sums_before
from deskgrid.plans.workflow import replay_bookings, replay_bookings_job, replayed_tables
from deskgrid.sources.tables import load_tables


def plain_replay(bookings, approvals, rooms, employees) -> dict:
    """``booking_id: (outcome, status)``, from pandas tables, by running through all events in order."""
    late = pd.Timestamp.max.value
    moment = lambda time: late if pd.isna(time) else pd.Timestamp(time).value
    events = []
    for b in bookings.itertuples():
        events.append((moment(b.created_at), 0, b.booking_id, b))
        if b.booking_status == "Cancelled":
            events.append((moment(b.updated_at), 2, b.booking_id, b))
    for a in approvals.itertuples():
        if a.approval_status in ("Approved", "Not Approved", "Rejected"):
            events.append((moment(a.approval_time), 1, a.booking_id, a))
    room_of = {r.room_id: r for r in rooms.itertuples()}
    staff = set(employees["employee_id"])
    outcome, status, times = {}, {}, {}
    for _, kind, number, row in sorted(events, key=lambda e: e[:3]):
        if kind == 2:
            if status.get(number) in ("Pending", "Approved"):
                status[number] = "Cancelled"
        elif kind == 1:
            if status.get(number) == "Pending":
                status[number] = "Approved" if row.approval_status == "Approved" else "Rejected"
        else:
            room = room_of.get(row.room_id)
            taken = lambda: any(
                status[other] == "Approved" and r == row.room_id and s < row.end_time and e > row.start_time
                for other, (r, s, e) in times.items()
            )
            if pd.isna(row.room_id) or pd.isna(row.start_time) or pd.isna(row.end_time):
                outcome[number] = V.MISSING_FIELDS
            elif row.start_time >= row.end_time:
                outcome[number] = V.END_BEFORE_START
            elif row.start_time < row.created_at:
                outcome[number] = V.IN_THE_PAST
            elif taken():
                outcome[number] = V.SLOT_TAKEN
            elif room is None:
                outcome[number] = V.ROOM_NOT_FOUND
            elif room.is_disabled == 1:
                outcome[number] = V.ROOM_UNAVAILABLE
            elif row.employee_id not in staff:
                outcome[number] = V.BOOKING_FAILED
            else:
                outcome[number] = V.BOOKING_CREATED
                status[number] = "Pending" if room.room_type == "VIP" else "Approved"
                times[number] = (row.room_id, row.start_time, row.end_time)
    return {number: (said, status.get(number)) for number, said in outcome.items()}


def expected(tb) -> dict:
    return plain_replay(*(getattr(tb, name).toPandas() for name in ("bookings", "booking_approvals", "rooms", "employees")))


def busy_tables(spark, seed: int, requests: int):
    """Few rooms and hours for many requests, with decisions and cancellations before, between and after them."""
    rng = random.Random(seed)
    hour = lambda low, high: t(f"2024-05-{rng.randint(1, 2):02} {rng.randint(low, high):02}:00")
    sometimes = lambda value, chance: value if rng.random() < chance else None
    bookings, approvals = [], []
    for number in range(requests):
        bookings.append({
            "booking_id": number, "employee_id": rng.choice([1, 1, 1, 2, 9, None]), "room_id": rng.choice([1, 1, 1, 2, 2, 2, 3, 8, None]),
            "start_time": sometimes(hour(8, 14), 0.98), "end_time": sometimes(hour(10, 18), 0.98),
            "created_at": sometimes(t(f"2024-04-01 {rng.randint(0, 9):02}:00"), 0.95),
            "updated_at": sometimes(t(f"2024-04-01 {rng.randint(0, 12):02}:00"), 0.9),
            "booking_status": rng.choice(["Cancelled", "Cancelled", "Approved", None]), "cancellation_reason": "ill",
        })
        if rng.random() < 0.7:
            approvals.append({
                "booking_id": number, "approved_by": 1, "approval_reason": "ok",
                "approval_status": rng.choice(["Approved", "Not Approved", "Rejected", "Pending", None]),
                "approval_time": sometimes(t(f"2024-04-01 {rng.randint(0, 12):02}:00"), 0.9),
            })
    rooms = [{"room_id": 1, "room_type": "Normal"}, {"room_id": 2, "room_type": "VIP"}, {"room_id": 3, "is_disabled": 1}]
    return tables(spark, bookings=bookings, booking_approvals=approvals, rooms=rooms, employees=[{"employee_id": 1}, {"employee_id": 2}])


@pytest.mark.parametrize(("seed", "cell"), [(1, 10_000), (2, 60)])
def test_replay_equals_one_event_at_a_time(spark, seed, cell):
    tb = busy_tables(spark, seed, 400)
    got = {r.booking_id: (r.outcome, r.booking_status) for r in replay_bookings(tb, cell).collect()}
    want = expected(tb)
    assert got == want
    assert {V.SLOT_TAKEN, V.BOOKING_CREATED, V.BOOKING_FAILED, V.ROOM_UNAVAILABLE} <= {o for o, _ in want.values()}
    assert {"Pending", "Approved", "Rejected", "Cancelled"} <= {s for _, s in want.values()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_of_stored_tables(spark, name):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    got = {r.booking_id: (r.outcome, r.booking_status) for r in replay_bookings_job(spark, folder).collect()}
    assert got == expected(load_tables(spark, folder))


def test_replayed_tables_hold_what_was_accepted(spark):
    tb = busy_tables(spark, 4, 300)
    outcomes = replay_bookings(tb).checkpoint()
    status = {r.booking_id: r.booking_status for r in outcomes.collect() if r.booking_status}
    bookings, approvals = replayed_tables(outcomes, tb)
    kept = {r["booking_id"]: r for r in rows(bookings)}
    assert {number: r["booking_status"] for number, r in kept.items()} == status
    assert all((r["cancellation_reason"] == "ill") == (r["booking_status"] == "Cancelled") for r in kept.values())
    queue = {r["booking_id"]: r for r in rows(approvals)}
    assert set(queue) == {number for number, r in kept.items() if r["room_id"] == 2}
    for number, r in queue.items():
        decided = {"Approved": ["Approved"], "Rejected": ["Not Approved"], "Pending": ["Waiting for Approval"]}
        assert r["approval_status"] in decided.get(status[number], ["Approved", "Waiting for Approval"])
        assert (r["approved_by"] is None) == (r["approval_status"] == "Waiting for Approval")


def test_freed_time_is_booked_again(spark):
    booking = lambda number, made, **more: {
        "booking_id": number, "employee_id": 1, "room_id": 1, "start_time": t("2024-05-01 09:00"), "end_time": t("2024-05-01 10:00"),
        "created_at": t(f"2024-04-01 {made}"), **more,
    }
    rooms, staff = [{"room_id": 1}], [{"employee_id": 1}]
    cancelled = {"booking_status": "Cancelled", "updated_at": t("2024-04-01 03:00")}
    tb = tables(spark, rooms=rooms, employees=staff, bookings=[booking(1, "01:00", **cancelled), booking(2, "02:00"), booking(3, "03:00"), booking(4, "04:00")])
    got = {r.booking_id: (r.outcome, r.booking_status) for r in replay_bookings(tb).collect()}
    assert got == {1: (V.BOOKING_CREATED, "Cancelled"), 2: (V.SLOT_TAKEN, None), 3: (V.SLOT_TAKEN, None), 4: (V.BOOKING_CREATED, "Approved")}


def test_sums_before_do_not_depend_on_the_span(spark):
    rng = random.Random(6)
    points = {(rng.choice("ab"), rng.randint(-50, 50)): rng.randint(-3, 3) for _ in range(80)}
    df = spark.createDataFrame([(g, at, n) for (g, at), n in points.items()], "g string, at long, n long")
    for span in (1, 7, 1_000):
        for r in with_sums_before(df, "g", "at", ["n"], span).collect():
            earlier = sorted((at, n) for (g, at), n in points.items() if g == r.g and at < r["at"])
            assert (r.n_before, r.n_last) == (sum(n for _, n in earlier), earlier[-1][1] if earlier else 0)
