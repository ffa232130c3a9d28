"""Loading under the schema's rules against a plain load of one row at a time."""

from __future__ import annotations

import itertools
import os

import pytest

from builders import tables
from conftest import data_root
from deskgrid.operators.claims import first_come
from deskgrid.plans.enforcement import KEYS, Store, enforce_constraints, enforce_table, refused_rows
from deskgrid.plans.quality import audit_constraints
from deskgrid.sources.schemas import REQUEST_SCHEMAS
from deskgrid.sources.tables import load_tables, read_requests, tables_from

STATUSES = ("Pending", "Approved", "Rejected", "Cancelled", "Expired")
# For each table, parents first: its key, unique columns, allowed values, longest texts and parents.
RULES = {
    "departments": (["department_id"], ["department_name"], {}, {"department_name": 100}, {}),
    "positions": (["position_id"], ["position_name"], {}, {"position_name": 100}, {}),
    "employees": (["employee_id"], ["email"], {"is_locked": (0, 1)}, {"name": 100, "email": 100, "phone_number": 20}, {}),
    "rooms": (["room_id"], [], {"is_disabled": (0, 1)}, {"room_name": 100}, {}),
    "assignments": (
        ["employee_id", "department_id", "position_id"], [], {}, {},
        {"employee_id": "employees", "department_id": "departments", "position_id": "positions"},
    ),
    "room_amenities": (["room_id", "amenity_name"], [], {}, {"amenity_name": 100}, {"room_id": "rooms"}),
    "access_permissions": (
        ["permission_id"], [], {"access_level": ("Read", "Write", "Delete")}, {"screen_name": 100, "access_level": 10}, {"position_id": "positions"},
    ),
    "user_credentials": (["user_id"], ["username"], {}, {"username": 100}, {"employee_id": "employees"}),
    "bookings": (
        ["booking_id"], [], {"booking_status": STATUSES}, {"booking_status": 20, "cancellation_reason": 255},
        {"employee_id": "employees", "room_id": "rooms"},
    ),
    "booking_approvals": (
        ["booking_id"], [], {"approval_status": ("Waiting for Approval", "Approved", "Not Approved")},
        {"approval_status": 20, "approval_reason": 255}, {"booking_id": "bookings", "approved_by": "employees"},
    ),
    "room_access_log": (["access_log_id"], [], {}, {}, {"booking_id": "bookings"}),
    "system_logs": (["log_id"], [], {}, {"action": 100, "details": 4000}, {}),
    "unlock_requests": (["employee_id", "request_time"], [], {}, {"approval_status": 20, "approval_reason": 255}, {}),
}


def plain_load(frames: dict) -> tuple[dict, set]:
    """The loaded rows of each table, and ``(table, rule, key)`` of the refused ones."""
    loaded, refused, ids = {}, set(), {}
    for table, (key, unique, checks, lengths, parents) in RULES.items():
        taken, loaded[table] = {column: set() for column in ("pk", *unique)}, []
        values = lambda row: tuple(row[k] for k in key)
        for row in sorted(set(frames[table].collect()), key=lambda r: [(v is not None, v) for v in values(r)]):
            broken = {f"check:{c}" for c, allowed in checks.items() if row[c] is not None and row[c] not in allowed}
            broken |= {f"length:{c}" for c, most in lengths.items() if len(row[c] or "") > most}
            broken |= {f"fk:{c}" for c, parent in parents.items() if row[c] is not None and row[c] not in ids[parent]}
            broken |= {f"unique:{c}" for c in unique if row[c] is not None and row[c] in taken[c]}
            if None in values(row) or values(row) in taken["pk"]:
                broken.add("pk")
            if broken:
                text = "|".join("" if v is None else str(v) for v in values(row))
                refused |= {(table, rule, text) for rule in broken}
            else:
                loaded[table].append(row)
                taken["pk"].add(values(row))
                for column in unique:
                    taken[column].add(row[column])
        ids[table] = {row[key[0]] for row in loaded[table]}
    return loaded, refused


def check(tb, credentials, folder=None) -> set:
    frames = dict(tb.items()) | {"user_credentials": credentials}
    store = enforce_constraints(tb, credentials, folder)
    loaded, refused = plain_load(frames)
    assert {tuple(r) for r in refused_rows(store).collect()} == refused
    for table in KEYS:
        assert sorted(map(str, store.loaded(table).collect())) == sorted(map(str, loaded[table])), table
    spark = credentials.sparkSession
    assert audit_constraints(tables_from(spark, {name: store.loaded(name) for name, _ in tb.items()})).isEmpty()
    return refused


def test_refusals_cascade_and_claim_nothing(spark):
    staff = [
        {"employee_id": 1, "email": "a@x", "is_locked": 7}, {"employee_id": 2, "email": "a@x"}, {"employee_id": 3, "email": "a@x"},
        {"employee_id": 4, "email": None}, {"employee_id": 5, "email": None}, {"employee_id": None, "email": "b@x"}, {"employee_id": 6, "email": "b@x"},
    ]
    booking = lambda number, employee: {"booking_id": number, "employee_id": employee, "room_id": 1, "booking_status": "Approved"}
    tb = tables(
        spark, employees=staff, rooms=[{"room_id": 1}, {"room_id": 1}, {"room_id": 2, "room_name": "r" * 101}],
        bookings=[booking(1, 1), booking(2, 2), booking(3, 3), booking(4, None), {"booking_id": 5, "room_id": 2}],
        booking_approvals=[{"booking_id": n, "approval_status": "Pending"} for n in (1, 2, 5)],
        room_access_log=[{"access_log_id": n, "booking_id": 1 + n % 2} for n in range(4)],
        room_amenities=[{"room_id": 2, "amenity_name": "Desk"}, {"room_id": 1, "amenity_name": None}],
    )
    users = spark.createDataFrame([(1, 1, "ann", None, None), (2, 2, "ann", None, None), (3, 4, "ann", None, None)], REQUEST_SCHEMAS["user_credentials"])
    refused = check(tb, users)
    assert {r[1:] for r in refused if r[0] == "employees"} == {("check:is_locked", "1"), ("unique:email", "3"), ("pk", "")}
    assert {r[1:] for r in refused if r[0] == "bookings"} == {("fk:employee_id", "1"), ("fk:employee_id", "3"), ("fk:room_id", "5")}
    assert {r[1:] for r in refused if r[0] == "user_credentials"} == {("fk:employee_id", "1"), ("unique:username", "3")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_tables(spark, name, tmp_path):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    assert check(load_tables(spark, folder), read_requests(spark, folder, "user_credentials"), str(tmp_path / "store"))


def test_first_come_takes_rows_in_turn(spark):
    values = [None, *"abc"]
    rows = [(n, x, y) for n, (x, y) in enumerate(itertools.islice(itertools.cycle(itertools.product(values, "pq")), 3, 40, 3))]
    taken, want = [set(), set()], set()
    for n, *mine in rows:
        if not any(v in t for v, t in zip(mine, taken)):
            want.add(n)
            for v, t in zip(mine, taken):
                t |= {v} - {None}
    got = first_come(spark.createDataFrame(rows, "n long, x string, y string"), "n", ["x", "y"])
    assert {r.n for r in got.collect()} == want and len(want) > 1


def test_large_tables_are_judged_in_all_partitions(spark):
    logs = tables(spark, system_logs=[{"log_id": 1, "action": "a"}, {"log_id": 1, "action": "a"}, {"log_id": 2, "action": "b" * 101}]).system_logs
    judged = enforce_table(logs, "system_logs", Store(spark, "unused", {}))
    assert sorted((r["log_id"], r["refused"]) for r in judged.collect()) == [(1, False), (2, True)]
    exchanges = [line for line in judged._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and all("REPARTITION_BY_NUM" in line for line in exchanges)
