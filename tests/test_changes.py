"""Booking transitions and master-data changes on hand-made rows."""

from __future__ import annotations

from builders import rows, t, tables
from deskgrid.functions import vocabulary as V
from deskgrid.plans import masterdata, transitions

POSITIONS = [{"position_id": 1, "position_name": "Admin"}, {"position_id": 3, "position_name": "Employee"}]
BASE = dict(
    positions=POSITIONS,
    departments=[{"department_id": 1, "department_name": "Ops"}],
    employees=[{"employee_id": 1, "name": "boss", "email": "b@x"}, {"employee_id": 2, "name": "ann", "email": "a@x"},
               {"employee_id": 3, "name": "cy", "email": "c@x"}],
    assignments=[{"employee_id": 1, "department_id": 1, "position_id": 1}, {"employee_id": 2, "department_id": 1, "position_id": 3}],
    rooms=[{"room_id": 1, "room_name": "A", "building_id": 1, "floor_number": 0, "capacity": 4, "is_disabled": 0}],
    room_amenities=[{"room_id": 1, "amenity_name": "TV"}],
    bookings=[
        {"booking_id": 10, "employee_id": 2, "room_id": 1, "booking_status": "Approved"},
        {"booking_id": 11, "employee_id": 2, "room_id": 1, "booking_status": "Pending"},
        {"booking_id": 12, "employee_id": 2, "room_id": 1, "booking_status": "Rejected"},
        {"booking_id": 13, "employee_id": 99, "room_id": 1, "booking_status": "Pending"},
    ],
    booking_approvals=[{"booking_id": 11, "approval_status": "Waiting for Approval"}],
    access_permissions=[{"permission_id": 5, "position_id": 3, "screen_name": "Rooms", "access_level": "Read"}],
)


def test_cancel_rules_and_first_valid_request_wins(spark):
    tb = tables(spark, **BASE)
    req = spark.createDataFrame(
        [(1, 10, 3, "mine"), (2, 10, 2, None), (3, 10, 2, "plans"), (4, 10, 1, "admin too"), (5, 12, 2, "x"),
         (6, 13, 2, "x"), (7, 11, 1, "admin")],
        "request_id long, booking_id long, employee_id long, reason string",
    )
    out, new = transitions.cancel_bookings(tb, req, "2025-01-01")
    got = {r["request_id"]: r["outcome"] for r in rows(out)}
    assert got == {1: V.CANCEL_UNAUTHORIZED, 2: V.CANCEL_REASON_REQUIRED, 3: V.BOOKING_CANCELLED, 4: V.CANNOT_CANCEL,
                   5: V.CANNOT_CANCEL, 6: V.BOOKING_NOT_FOUND, 7: V.BOOKING_CANCELLED}
    b = {r["booking_id"]: (r["booking_status"], r["cancellation_reason"]) for r in rows(new.bookings)}
    assert b[10] == ("Cancelled", "plans") and b[11] == ("Cancelled", "admin") and b[12] == ("Rejected", None)


def test_decisions_need_an_admin_and_a_pending_booking(spark):
    tb = tables(spark, **BASE)
    req = spark.createDataFrame(
        [(1, 11, 2, True, "ok"), (2, 11, 1, None, "ok"), (3, 11, 1, False, "no"), (4, 11, 1, True, "late"), (5, 10, 1, True, "x")],
        "request_id long, booking_id long, approver_id long, is_approved boolean, reason string",
    )
    out, new = transitions.decide_bookings(tb, req, "2025-01-01")
    got = {r["request_id"]: r["outcome"] for r in rows(out)}
    assert got == {1: V.APPROVE_UNAUTHORIZED, 2: V.DECISION_REQUIRED, 3: V.BOOKING_REJECTED, 4: V.ONLY_PENDING, 5: V.ONLY_PENDING}
    assert {r["booking_id"]: r["booking_status"] for r in rows(new.bookings)}[11] == "Rejected"
    [a] = rows(new.booking_approvals)
    assert (a["approval_status"], a["approved_by"], a["approval_reason"]) == ("Not Approved", 1, "no")


def test_rooms_create_and_update(spark):
    tb = tables(spark, **BASE)
    req = spark.createDataFrame(
        [(1, "B", 1, 0, 6, None, "VIP", ["TV", "Projector"]), (2, "C", 1, None, 6, None, None, None), (3, "D", 2, 3, 8, 1, None, ["TV", "TV"])],
        "request_id long, room_name string, building_id long, floor_number long, capacity long, is_disabled int, room_type string, amenities array<string>",
    )
    out, new = masterdata.create_rooms(tb, req, "2025-01-01")
    got = {r["request_id"]: (r["outcome"], r["room_id"]) for r in rows(out)}
    assert got == {1: (V.ROOM_CREATED, 2), 2: (V.MISSING_FIELDS, None), 3: (V.ROOM_CREATE_FAILED, None)}
    assert sorted(r["amenity_name"] for r in rows(new.room_amenities) if r["room_id"] == 2) == ["Projector", "TV"]
    upd = spark.createDataFrame(
        [(1, 1, "A2", 1, 0, 4, None, None), (2, 2, "B2", 1, 1, 6, 0, []), (3, 7, "Z", 1, 1, 1, 0, None)],
        "request_id long, room_id long, room_name string, building_id long, floor_number long, capacity long, is_disabled int, amenities array<string>",
    )
    out, newer = masterdata.update_rooms(new, upd, "2025-01-02")
    assert {r["request_id"]: r["outcome"] for r in rows(out)} == {1: V.ROOM_UPDATED, 2: V.ROOM_UPDATED, 3: V.ROOM_NOT_FOUND}
    names = {r["room_id"]: r["room_name"] for r in rows(newer.rooms)}
    assert names == {1: "A2", 2: "B2"}
    amen = sorted((r["room_id"], r["amenity_name"]) for r in rows(newer.room_amenities))
    assert amen == [(1, "TV")]  # room 1 kept its set (no list), room 2 cleared (empty list)


def test_onboarding_and_employee_updates(spark):
    tb = tables(spark, **BASE)
    req = spark.createDataFrame(
        [(1, "dee", "d@x", None, 1, 3, None), (2, "eve", "d@x", None, 1, 3, None), (3, "fay", "a@x", None, 1, 3, None),
         (4, "gus", "g@x", None, 9, 3, None), (5, None, "g@x", None, 1, 3, "gus"), (6, "hal", None, None, 1, 3, "gus")],
        "request_id long, name string, email string, phone_number string, department_id long, position_id long, username string",
    )
    held = spark.createDataFrame([], "user_id long, employee_id long, username string, created_at timestamp, updated_at timestamp")
    out, new, accounts = masterdata.onboard_employees(tb, held, req, "2025-01-01")
    got = {r["request_id"]: (r["outcome"], r["employee_id"]) for r in rows(out)}
    assert got == {1: (V.EMPLOYEE_CREATED, 4), 2: (V.EMAIL_OR_USERNAME_TAKEN, None), 3: (V.EMAIL_OR_USERNAME_TAKEN, None),
                   4: (V.EMPLOYEE_CREATE_FAILED, None), 5: (V.EMPLOYEE_CREATED, 5), 6: (V.EMAIL_OR_USERNAME_TAKEN, None)}
    assert [(r["user_id"], r["employee_id"], r["username"]) for r in rows(accounts, ["user_id"])] == [(1, 4, None), (2, 5, "gus")]
    upd = spark.createDataFrame(
        [(1, 2, "ann", "b@x", None, None, None), (2, 2, "ann2", "a2@x", "1", 1, 1), (3, 8, "x", "x@x", None, None, None)],
        "request_id long, employee_id long, name string, email string, phone_number string, department_id long, position_id long",
    )
    out, newer = masterdata.update_employees(new, upd, "2025-01-02")
    assert {r["request_id"]: r["outcome"] for r in rows(out)} == {1: V.EMPLOYEE_UPDATE_FAILED, 2: V.EMPLOYEE_UPDATED, 3: V.EMPLOYEE_NOT_FOUND}
    assert [(r["department_id"], r["position_id"]) for r in rows(newer.assignments) if r["employee_id"] == 2] == [(1, 1)]


def test_departments_positions_and_grants(spark):
    tb = tables(spark, **BASE)
    req = spark.createDataFrame([(1, None, "Lab"), (2, None, "Lab"), (3, 1, "Ops2"), (4, None, ""), (5, 5, "X")],
                                "request_id long, department_id long, department_name string")
    out, new = masterdata.upsert_departments(tb, req)
    assert {r["request_id"]: r["outcome"] for r in rows(out)} == {
        1: V.DEPARTMENT_CREATED, 2: V.DEPARTMENT_NAME_TAKEN, 3: V.DEPARTMENT_UPDATED, 4: V.DEPARTMENT_NAME_REQUIRED, 5: V.DEPARTMENT_NOT_FOUND}
    assert sorted(r["department_name"] for r in rows(new.departments)) == ["Lab", "Ops2"]
    grants = spark.createDataFrame(
        [(1, 3, [("Rooms", "Write"), ("Reports", "Read")]), (2, 1, [("Rooms", "Owner")]), (3, 9, [])],
        "request_id long, position_id long, permissions array<struct<screen_name:string, access_level:string>>",
    )
    out, new = masterdata.replace_permissions(tb, grants)
    assert {r["request_id"]: r["outcome"] for r in rows(out)} == {1: V.PERMISSIONS_UPDATED, 2: V.PERMISSIONS_UPDATE_FAILED, 3: V.POSITION_NOT_FOUND}
    assert sorted((r["permission_id"], r["screen_name"], r["access_level"]) for r in rows(new.access_permissions)) == [
        (6, "Rooms", "Write"), (7, "Reports", "Read")]
    pos = spark.createDataFrame([(1, None, "Intern", [("Rooms", "Read")])],
                                "request_id long, position_id long, position_name string, permissions array<struct<screen_name:string, access_level:string>>")
    out, new = masterdata.upsert_positions(tb, pos)
    [o] = rows(out)
    assert (o["outcome"], o["position_id"]) == (V.POSITION_CREATED, 4)
    assert [(r["position_id"], r["screen_name"]) for r in rows(new.access_permissions) if r["position_id"] == 4] == [(4, "Rooms")]


def test_append_logs_requires_action_and_user(spark):
    tb = tables(spark, system_logs=[{"log_id": 7, "action": "LOGIN", "user_id": 1, "timestamp": t("2024-01-01 00:00")}])
    ev = spark.createDataFrame([(1, "LOGIN", 2, "x"), (2, "", 2, "y"), (3, "LOGOUT", None, "z")],
                               "request_id long, action string, user_id long, details string")
    out, new = masterdata.append_logs(tb, ev, "2025-01-01")
    assert {r["request_id"]: (r["outcome"], r["log_id"]) for r in rows(out)} == {
        1: (V.ACTION_LOGGED, 8), 2: (V.LOG_FIELDS_REQUIRED, None), 3: (V.LOG_FIELDS_REQUIRED, None)}
    assert new.system_logs.count() == 2
