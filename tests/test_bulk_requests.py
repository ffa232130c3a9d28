"""Bulk requests against a plain replay, one request at a time, of the stored request tables."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskgrid.operators.claims import _taken, settle_claims
from deskgrid.plans import masterdata

FOLDERS = [f"{os.environ['TEST_DATA_DIR']}/sf0.01"]


def stored(folder: str, name: str) -> list[dict]:
    """The table's rows with empty texts as None, by their first column."""
    cursor = duckdb.sql(f"select * from read_parquet('{folder}/{name}.parquet')")
    names = cursor.columns
    found = [{n: None if v == "" else v for n, v in zip(names, row, strict=True)} for row in cursor.fetchall()]
    return sorted(found, key=lambda r: r[names[0]])


def result(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_onboarding(spark, folder):
    emails = {e["email"] for e in stored(folder, "employees")} - {None}
    users = {a["username"] for a in stored(folder, "user_credentials")} - {None}
    departments = {d["department_id"] for d in stored(folder, "departments")}
    positions = {p["position_id"] for p in stored(folder, "positions")}
    want = []
    for r in stored(folder, "employee_requests"):
        if r["request_type"] != "details" or r["employee_id"] is not None:
            continue
        if r["email"] in emails:
            outcome = "Email or username already exists"
        elif r["department_id"] not in departments or r["position_id"] not in positions:
            outcome = "Failed to create employee"
        elif r["username"] in users:
            outcome = "Email or username already exists"
        else:
            outcome = "Employee created successfully"
            emails |= {r["email"]} - {None}
            users |= {r["username"]} - {None}
        want.append((r["request_id"], outcome))
    got = masterdata.onboard_employees_job(spark, folder)
    assert result(got, "request_id", "outcome") == sorted(want, key=repr)
    ids = [r["employee_id"] for r in got.where("employee_id is not null").collect()]
    assert len(set(ids)) == len(ids) == sum(o.endswith("successfully") for _, o in want)
    assert not ids or min(ids) > max(e["employee_id"] for e in stored(folder, "employees"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_employee_updates(spark, folder):
    email = {e["employee_id"]: e["email"] for e in stored(folder, "employees")}
    departments = {d["department_id"] for d in stored(folder, "departments")}
    positions = {p["position_id"] for p in stored(folder, "positions")}
    assigned = {a["employee_id"] for a in stored(folder, "assignments")}
    holders = defaultdict(set)
    for employee, held in email.items():
        holders[held].add(employee)
    outcomes, last = [], {}
    for r in stored(folder, "employee_requests"):
        employee = r["employee_id"]
        if r["request_type"] != "details" or employee is None:
            continue
        moves = r["department_id"] is not None and r["position_id"] is not None and employee in assigned
        if employee not in email:
            outcome = "Employee not found"
        elif r["email"] is not None and holders[r["email"]] - {employee}:
            outcome = "Failed to update employee"
        elif moves and (r["department_id"] not in departments or r["position_id"] not in positions):
            outcome = "Failed to update employee"
        else:
            outcome = "Employee updated successfully"
            holders[email[employee]].discard(employee)
            holders[r["email"]].add(employee)
            email[employee], last[employee] = r["email"], r["request_id"]
        outcomes.append((r["request_id"], employee, outcome))
    want = [(*o, last.get(o[1]) == o[0]) for o in outcomes]
    got = masterdata.update_employees_job(spark, folder)
    assert result(got, "request_id", "employee_id", "outcome", "in_force") == sorted(want, key=repr)


def bad(grants) -> bool:
    levels = (None, "", "Read", "Write", "Delete")
    return any(g is None or g["access_level"] not in levels for g in grants or [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kind", ["department", "position"])
def test_departments_and_positions(spark, folder, kind):
    name = {d[f"{kind}_id"]: d[f"{kind}_name"] for d in stored(folder, f"{kind}s")}
    known, grants, want = set(name), defaultdict(int), []
    for g in stored(folder, "access_permissions"):
        grants[g["position_id"]] += 1
    title = kind.capitalize()
    for r in stored(folder, "org_requests"):
        if r["request_type"] != kind:
            continue
        key, new, wrong = r[f"{kind}_id"], r[f"{kind}_name"], kind == "position" and bad(r["permissions"])
        held = new is not None and any(n == new and k != key for k, n in name.items())
        count = None
        if kind == "department" and new is None:
            outcome = "Department name is required"
        elif key is not None and key not in known:
            outcome = f"{title} not found"
        elif held or wrong:
            failed = "update" if key is not None else "create"
            outcome = f"{title} name already exists" if held and key is None else f"Failed to {failed} {kind}"
        else:
            outcome = f"{title} {'created' if key is None else 'updated'} successfully"
            key = ("new", r["request_id"]) if key is None else key
            name[key] = new
            if r["permissions"] is not None:
                grants[key] = len(r["permissions"])
            count = grants[key]
        want.append((r["request_id"], outcome, count) if kind == "position" else (r["request_id"], outcome))
    if kind == "position":
        got = result(masterdata.upsert_positions_job(spark, folder), "request_id", "outcome", "permission_count")
    else:
        got = result(masterdata.upsert_departments_job(spark, folder), "request_id", "outcome")
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_replaced_grants(spark, folder):
    known, last = {p["position_id"] for p in stored(folder, "positions")}, {}
    for r in stored(folder, "org_requests"):
        if r["request_type"] == "position" and r["position_id"] in known and r["permissions"] is not None and not bad(r["permissions"]):
            last[r["position_id"]] = r["permissions"]
    want = [(g["position_id"], g["screen_name"], g["access_level"]) for g in stored(folder, "access_permissions") if g["position_id"] not in last]
    want += [(p, g["screen_name"] or None, g["access_level"] or None) for p, grants in last.items() for g in grants]
    got = masterdata.replace_permissions_job(spark, folder)
    assert result(got, "position_id", "screen_name", "access_level") == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rooms(spark, folder):
    known, amenities = {r["room_id"] for r in stored(folder, "rooms")}, defaultdict(list)
    for a in stored(folder, "room_amenities"):
        amenities[a["room_id"]].append(a["amenity_name"])
    created, updated = [], []
    for r in stored(folder, "room_requests"):
        room, given = r["room_id"], r["amenities"]
        wrong = r["is_disabled"] not in (None, 0, 1) or given is not None and (len(set(given)) < len(given) or None in given or "" in given)
        if any(r[c] is None for c in ("room_name", "building_id", "floor_number", "capacity")):
            outcome = "Missing required fields"
        elif room is not None and room not in known:
            outcome = "Room not found"
        elif wrong:
            outcome = f"Failed to {'create' if room is None else 'update'} room"
        else:
            outcome = f"Room {'created' if room is None else 'updated'} successfully"
        done = outcome.endswith("successfully")
        if room is None:
            created.append((r["request_id"], outcome, (r["is_disabled"] or 0) if done else None, sorted(given or []) if done else None))
            continue
        if done and given is not None:
            amenities[room] = given
        updated.append((r["request_id"], room, outcome, sorted(amenities[room]) if done else None))
    got = masterdata.create_rooms_job(spark, folder)
    assert result(got, "request_id", "outcome", "is_disabled", "amenities") == sorted(created, key=repr)
    got = masterdata.update_rooms_job(spark, folder)
    assert result(got, "request_id", "room_id", "outcome", "amenities") == sorted(updated, key=repr)


claims = st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from(["x", "y", "z", None]), st.booleans()), max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(claims, st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from("xyz")), max_size=4, unique_by=lambda p: p[0]))
def test_claims_free_and_take_in_turn(spark, asked, held):
    holds, want = dict(held), {}
    for i, (entity, value, eligible) in enumerate(asked):
        taken = value is not None and any(v == value and e != entity for e, v in holds.items())
        want[i] = (eligible and not taken, [value] if taken else [])
        if want[i][0]:
            holds[entity] = value
    requests = [(i, e, [] if v is None else [v], ok) for i, (e, v, ok) in enumerate(asked)]
    got = settle_claims(
        spark.createDataFrame(requests, "request_id long, entity string, claims array<string>, eligible boolean"),
        spark.createDataFrame(held, "entity string, claim string"),
    )
    assert {r["request_id"]: (r["accepted"], r["taken"]) for r in got.collect()} == want


def test_claims_are_compared_without_broadcasts(spark):
    asked = spark.createDataFrame([(1, "a", ["x"], True)], "request_id long, entity string, claims array<string>, eligible boolean")
    stored = spark.createDataFrame([("b", "x")], "entity string, claim string")
    taken = _taken(asked, asked, stored)
    assert [tuple(r) for r in taken.collect()] == [(1, ["x"])]
    assert "Broadcast" not in taken._jdf.queryExecution().executedPlan().toString()
