"""Ordered admission equals a plain one-by-one replay of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import rows, t, tables
from deskgrid.functions import vocabulary as V
from deskgrid.operators.admission import decide, sweep

BASE = t("2024-03-01 08:00")
ROOMS = [
    {"room_id": 1, "room_name": "A", "is_disabled": 0, "room_type": "Normal"},
    {"room_id": 2, "room_name": "B", "is_disabled": 0, "room_type": "VIP"},
    {"room_id": 3, "room_name": "C", "is_disabled": 1, "room_type": "Normal"},
    {"room_id": 4, "room_name": "D", "is_disabled": 0, "room_type": "vip"},
]
EMPLOYEES = [{"employee_id": 1, "name": "x"}, {"employee_id": 2, "name": "y"}]

request = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3, 4, 5, None]),  # room (5 is unknown)
    st.integers(0, 12),  # start step (30 minutes)
    st.integers(-1, 4),  # length in steps
    st.sampled_from([1, 2, 9, None]),  # employee (9 unknown)
    st.sampled_from([None, 0, 6]),  # clock step
)


def replay(reqs, rooms, employees):
    room_by_id = {r["room_id"]: r for r in rooms}
    known = {e["employee_id"] for e in employees}
    taken, out = {}, {}
    for r in sorted(reqs, key=lambda x: x["request_id"]):
        status = approval = None
        if r["room_id"] is None or r["start_time"] is None or r["end_time"] is None:
            outcome = V.MISSING_FIELDS
        elif r["start_time"] >= r["end_time"]:
            outcome = V.END_BEFORE_START
        elif r["clock"] is not None and r["start_time"] < r["clock"]:
            outcome = V.IN_THE_PAST
        elif any(s < r["end_time"] and e > r["start_time"] for s, e in taken.get(r["room_id"], [])):
            outcome = V.SLOT_TAKEN
        elif r["room_id"] not in room_by_id:
            outcome = V.ROOM_NOT_FOUND
        elif room_by_id[r["room_id"]]["is_disabled"] == 1:
            outcome = V.ROOM_UNAVAILABLE
        elif r["employee_id"] not in known:
            outcome = V.BOOKING_FAILED
        else:
            outcome = V.BOOKING_CREATED
            if room_by_id[r["room_id"]]["room_type"] == "VIP":
                status, approval = V.PENDING, V.WAITING_FOR_APPROVAL
            else:
                status = V.APPROVED
                taken.setdefault(r["room_id"], []).append((r["start_time"], r["end_time"]))
        out[r["request_id"]] = (outcome, status, approval)
    return out


def request_frame(spark, reqs):
    return spark.createDataFrame(
        [(r["request_id"], r["employee_id"], r["room_id"], r["start_time"], r["end_time"], r["clock"]) for r in reqs],
        "request_id long, employee_id long, room_id long, start_time timestamp, end_time timestamp, clock timestamp",
    )


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=30), st.randoms())
def test_matches_sequential_replay(spark, items, rnd):
    ids = rnd.sample(range(1, 1000), len(items))
    reqs = []
    for rid, (room, start, length, emp, clock) in zip(ids, items):
        s = BASE + dt.timedelta(minutes=30 * start)
        reqs.append({"request_id": rid, "room_id": room, "start_time": s, "end_time": s + dt.timedelta(minutes=30 * length),
                     "employee_id": emp, "clock": None if clock is None else BASE + dt.timedelta(minutes=30 * clock)})
    tb = tables(spark, rooms=ROOMS, employees=EMPLOYEES)
    got = {r["request_id"]: (r["outcome"], r["booking_status"], r["approval_status"])
           for r in rows(decide(request_frame(spark, reqs), tb.rooms, tb.employees, cell=4))}
    assert got == replay(reqs, ROOMS, EMPLOYEES)


def test_one_busy_room_is_decided_in_cells(spark):
    """Made-up requests that cover one room without a gap, some in time order and some long."""
    import random

    rnd = random.Random(3)
    reqs = []
    for i in range(400):
        start = i // 2 if i < 200 else rnd.randrange(200)
        s = BASE + dt.timedelta(minutes=30 * start)
        length = 60 if i % 97 == 5 else rnd.randint(1, 4)
        reqs.append({"request_id": i, "room_id": 1, "start_time": s, "end_time": s + dt.timedelta(minutes=30 * length),
                     "employee_id": rnd.choice([1, 2, 2, 9]), "clock": None})
    tb = tables(spark, rooms=ROOMS, employees=EMPLOYEES)
    got = {r["request_id"]: (r["outcome"], r["booking_status"], r["approval_status"])
           for r in rows(decide(request_frame(spark, reqs), tb.rooms, tb.employees, cell=60))}
    assert got == replay(reqs, ROOMS, EMPLOYEES)


def test_chain_accepts_first_and_third(spark):
    reqs = [
        {"request_id": 1, "room_id": 1, "start_time": t("2024-02-01 09:00"), "end_time": t("2024-02-01 10:00"), "employee_id": 1, "clock": None},
        {"request_id": 2, "room_id": 1, "start_time": t("2024-02-01 09:30"), "end_time": t("2024-02-01 10:30"), "employee_id": 1, "clock": None},
        {"request_id": 3, "room_id": 1, "start_time": t("2024-02-01 10:00"), "end_time": t("2024-02-01 11:00"), "employee_id": 1, "clock": None},
    ]
    vip = [dict(r, request_id=r["request_id"] + 10, room_id=2) for r in reqs]
    tb = tables(spark, rooms=ROOMS, employees=EMPLOYEES)
    got = {r["request_id"]: r["outcome"] for r in rows(decide(request_frame(spark, reqs + vip), tb.rooms, tb.employees))}
    assert [got[1], got[2], got[3]] == [V.BOOKING_CREATED, V.SLOT_TAKEN, V.BOOKING_CREATED]
    assert [got[11], got[12], got[13]] == [V.BOOKING_CREATED] * 3


def test_sweep_keeps_state_between_calls_and_merges_touching_time():
    starts, ends = [], []
    assert sweep([(1, 0, 10, True)], starts, ends) == [(1, "accept")]
    assert sweep([(2, 5, 15, True), (3, 10, 20, True)], starts, ends) == [(2, "taken"), (3, "accept")]
    assert (starts, ends) == ([0], [20])
    assert sweep([(4, 30, 40, True), (5, 20, 30, True), (6, 19, 21, True), (7, 40, 41, False)], starts, ends) == [
        (4, "accept"), (5, "accept"), (6, "taken"), (7, "failed")]
    assert (starts, ends) == ([0], [40])


def test_sweep_equals_a_list_scan_on_random_rows():
    import random

    rnd = random.Random(7)
    for _ in range(200):
        rows_ = [(i, a, a + rnd.randint(1, 6), rnd.random() < 0.9) for i, a in enumerate(rnd.choices(range(30), k=25))]
        accepted, want = [], []
        for rid, s, e, known in rows_:
            if any(a < e and b > s for a, b in accepted):
                want.append((rid, "taken"))
            elif not known:
                want.append((rid, "failed"))
            else:
                accepted.append((s, e))
                want.append((rid, "accept"))
        assert sweep(rows_) == want


def test_admitted_tables_add_no_audit_violation(spark):
    from deskgrid.plans.admissions import admit_bookings, admitted_tables
    from deskgrid.plans.quality import audit_constraints

    reqs = []
    for i in range(40):
        s = BASE + dt.timedelta(minutes=30 * (i % 7))
        reqs.append({"request_id": i + 1, "room_id": [1, 2, 4][i % 3], "start_time": s, "end_time": s + dt.timedelta(minutes=60),
                     "employee_id": 1 + i % 2, "clock": None})
    tb = tables(spark, rooms=ROOMS, employees=EMPLOYEES)
    requests = request_frame(spark, reqs)
    decided = admit_bookings(requests, tb)
    new_bookings, new_approvals = admitted_tables(decided, requests, 1, "key")
    after = tb.with_tables(bookings=new_bookings, booking_approvals=new_approvals)
    assert audit_constraints(after).count() == 0
    assert new_approvals.count() == decided.where("approval_status = 'Waiting for Approval'").count() > 0
    secrets = [r["secret_number"] for r in new_bookings.collect()]
    assert all(len(x) == 8 and x == x.upper() for x in secrets) and len(set(secrets)) == len(secrets)
