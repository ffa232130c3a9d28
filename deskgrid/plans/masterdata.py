"""Bulk master-data changes: rooms, employees, departments, positions, grants, log events.

Every function takes a requests DataFrame with a unique ``request_id``, and
gives the outcomes and new table versions that carrying the requests out one
at a time in that order would give. Refused requests change nothing. Names,
emails and usernames compare exactly; one given up by a change is free again.
New ids continue densely above the stored maximum, in request order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskgrid.functions import vocabulary as V
from deskgrid.functions.expressions import as_utc
from deskgrid.operators.changes import append_rows, latest_change, update_rows
from deskgrid.operators.claims import settle_claims
from deskgrid.operators.ids import dense_ids, next_id
from deskgrid.plans import parameters as P
from deskgrid.sources.sinks import publish, read_published
from deskgrid.sources.tables import Tables, load_tables, read_requests


def _text(col: str) -> Column:
    return F.nullif(F.col(col), F.lit(""))


def _known(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(key, F.lit(True).alias(flag))


def _is(flag: str) -> Column:
    return F.coalesce(F.col(flag), F.lit(False))


def _so_far(key: str, value: Column) -> Column:
    """The last non-null ``value`` of this ``key`` up to this request."""
    upto = Window.partitionBy(key).orderBy("request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(upto)


# ----------------------------------------------------------------------------- rooms


def _room_fields_missing() -> Column:
    return _text("room_name").isNull() | F.col("building_id").isNull() | F.col("floor_number").isNull() | F.col("capacity").isNull()


def _room_refused() -> Column:
    """A flag other than 0 or 1, or amenities with a null or one name twice."""
    flag = ~F.coalesce(F.col("is_disabled").isin(0, 1), F.lit(True))
    nulls = F.exists("amenities", lambda a: a.isNull())
    repeats = F.size(F.array_distinct("amenities")) < F.size("amenities")
    return flag | (F.col("amenities").isNotNull() & (nulls | repeats))


def create_rooms(tables: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, Tables]:
    """Add rooms and their amenities.

    ``requests``: request_id, room_name, building_id, floor_number, capacity,
    is_disabled, amenities (array) and optionally room_type. Name, building,
    floor and capacity are required (floor 0 is valid); is_disabled defaults
    to 0. Returns ``(outcomes, new_tables)``; outcomes has request_id,
    outcome, and for accepted requests room_id, is_disabled and the sorted
    amenities.
    """
    clock = F.lit(as_utc(as_of))
    if "room_type" not in requests.columns:
        requests = requests.withColumn("room_type", F.lit(None).cast("string"))
    checked = requests.withColumn(
        "outcome",
        F.when(_room_fields_missing(), F.lit(V.MISSING_FIELDS)).when(_room_refused(), F.lit(V.ROOM_CREATE_FAILED)).otherwise(F.lit(V.ROOM_CREATED)),
    )
    ok = checked.where(F.col("outcome") == V.ROOM_CREATED).select(
        "request_id", "room_name", "building_id", "floor_number", "capacity", "room_type",
        F.coalesce("is_disabled", F.lit(0)).cast("int").alias("is_disabled"),
        F.array_sort(F.coalesce("amenities", F.array().cast("array<string>"))).alias("amenities"),
    )
    numbered = dense_ids(ok, [F.col("request_id")], start=next_id(tables.rooms, "room_id"), name="room_id")
    rooms = numbered.drop("request_id", "amenities").withColumns({"created_at": clock, "updated_at": clock})
    amenities = numbered.select("room_id", F.explode("amenities").alias("amenity_name"))
    outcomes = checked.select("request_id", "outcome").join(
        numbered.select("request_id", "room_id", "is_disabled", "amenities"), "request_id", "left"
    )
    return outcomes, tables.with_tables(
        rooms=append_rows(tables.rooms, rooms), room_amenities=append_rows(tables.room_amenities, amenities)
    )


def update_rooms(tables: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, Tables]:
    """Overwrite room attributes and, when a list is given, the amenity set.

    ``requests``: request_id, room_id, room_name, building_id, floor_number,
    capacity, is_disabled, amenities (array, NULL keeps the old set, an empty
    list clears it). Returns ``(outcomes, new_tables)``; outcomes has
    request_id, room_id, outcome and the room's sorted amenities right after
    an accepted request.
    """
    checked = requests.join(_known(tables.rooms, "room_id", "_known"), "room_id", "left").withColumn(
        "outcome",
        F.when(_room_fields_missing(), F.lit(V.MISSING_FIELDS))
        .when(F.col("_known").isNull(), F.lit(V.ROOM_NOT_FOUND))
        .when(_room_refused(), F.lit(V.ROOM_UPDATE_FAILED))
        .otherwise(F.lit(V.ROOM_UPDATED)),
    )
    ok = checked.where(F.col("outcome") == V.ROOM_UPDATED)
    attrs = ["room_name", "building_id", "floor_number", "capacity", "is_disabled"]
    rooms = update_rows(tables.rooms, ok, ["room_id"], attrs, order="request_id", stamp=F.lit(as_utc(as_of)))
    lists = latest_change(ok.where(F.col("amenities").isNotNull()), ["room_id"], ["amenities"], order="request_id")
    kept = tables.room_amenities.join(lists.select("room_id"), "room_id", "left_anti")
    replaced = lists.select("room_id", F.explode("_new_amenities").alias("amenity_name"))
    stored = tables.room_amenities.groupBy("room_id").agg(F.collect_set("amenity_name").alias("_stored"))
    after = ok.select("request_id", "room_id", _so_far("room_id", F.col("amenities")).alias("_given")).join(stored, "room_id", "left").select(
        "request_id", F.array_sort(F.coalesce("_given", "_stored", F.array().cast("array<string>"))).alias("amenities")
    )
    return checked.select("request_id", "room_id", "outcome").join(after, "request_id", "left"), tables.with_tables(
        rooms=rooms, room_amenities=kept.unionByName(replaced)
    )


# ------------------------------------------------------------------------- employees


def onboard_employees(tables: Tables, accounts: DataFrame, requests: DataFrame, as_of) -> tuple[DataFrame, Tables, DataFrame]:
    """Add employees with one assignment and an account each.

    ``accounts``: user_id, employee_id, username, created_at, updated_at.
    ``requests``: request_id, name, email, phone_number, department_id,
    position_id, username. Email and username must be free where given;
    department and position must exist. Returns ``(outcomes(request_id,
    outcome, employee_id), new_tables, new_accounts)``.
    """
    clock = F.lit(as_utc(as_of))
    email, username = F.concat(F.lit("email "), _text("email")), F.concat(F.lit("username "), _text("username"))
    r = (
        requests.join(_known(tables.departments, "department_id", "_department"), "department_id", "left")
        .join(_known(tables.positions, "position_id", "_position"), "position_id", "left")
        .withColumns({
            "entity": F.concat(F.lit("new "), F.col("request_id").cast("string")),
            "eligible": _is("_department") & _is("_position"),
            "claims": F.array_compact(F.array(email, username)),
        })
    )
    stored = tables.employees.select(F.col("employee_id").cast("string").alias("entity"), email.alias("claim")).unionByName(
        accounts.select(F.concat(F.lit("account "), F.col("user_id").cast("string")).alias("entity"), username.alias("claim"))
    )
    settled = settle_claims(r, stored.where("claim is not null"))
    checked = r.join(settled, "request_id").withColumn(
        "outcome",
        F.when(F.coalesce(F.array_contains("taken", email), F.lit(False)), F.lit(V.EMAIL_OR_USERNAME_TAKEN))
        .when(~F.col("eligible"), F.lit(V.EMPLOYEE_CREATE_FAILED))
        .when(~F.col("accepted"), F.lit(V.EMAIL_OR_USERNAME_TAKEN))
        .otherwise(F.lit(V.EMPLOYEE_CREATED)),
    )
    ok = checked.where("accepted").select(
        "request_id", _text("name").alias("name"), _text("email").alias("email"), _text("phone_number").alias("phone_number"),
        "department_id", "position_id", _text("username").alias("username"),
    )
    first, first_user = next_id(tables.employees, "employee_id"), next_id(accounts, "user_id")
    numbered = dense_ids(ok, [F.col("request_id")], start=first, name="employee_id")
    stamps = {"created_at": clock, "updated_at": clock}
    employees = numbered.select("employee_id", "name", "email", "phone_number", F.lit(0).alias("is_locked")).withColumns(stamps)
    assignments = numbered.select("employee_id", "department_id", "position_id", clock.alias("assignment_date"))
    added = numbered.select((F.col("employee_id") - first + first_user).alias("user_id"), "employee_id", "username").withColumns(stamps)
    outcomes = checked.select("request_id", "outcome").join(numbered.select("request_id", "employee_id"), "request_id", "left")
    new = tables.with_tables(
        employees=append_rows(tables.employees, employees), assignments=append_rows(tables.assignments, assignments)
    )
    return outcomes, new, append_rows(accounts, added)


def update_employees(tables: Tables, requests: DataFrame, as_of) -> tuple[DataFrame, Tables]:
    """Overwrite name, email and phone; move employees when department and position are both given.

    ``requests``: request_id, employee_id, name, email, phone_number,
    department_id, position_id. An email must not be another employee's at
    that moment. A move turns all of an employee's assignments into one;
    employees without any get none. Returns ``(outcomes, new_tables)``;
    outcomes has request_id, employee_id, outcome and in_force, true for each
    employee's last accepted request.
    """
    assigned = tables.assignments.select("employee_id").distinct()
    r = (
        requests.withColumns({c: _text(c) for c in ("name", "email", "phone_number")})
        .join(_known(tables.employees, "employee_id", "_known").hint("merge"), "employee_id", "left")
        .join(_known(assigned, "employee_id", "_assigned").hint("merge"), "employee_id", "left")
        .join(_known(tables.departments, "department_id", "_department"), "department_id", "left")
        .join(_known(tables.positions, "position_id", "_position"), "position_id", "left")
    )
    moves = F.col("department_id").isNotNull() & F.col("position_id").isNotNull() & _is("_assigned")
    r = r.withColumns({
        "entity": F.col("employee_id").cast("string"),
        "claims": F.array_compact(F.array("email")),
        "eligible": _is("_known") & (~moves | (_is("_department") & _is("_position"))),
    })
    stored = tables.employees.where("email is not null").select(F.col("employee_id").cast("string").alias("entity"), F.col("email").alias("claim"))
    checked = r.join(settle_claims(r, stored).hint("merge"), "request_id")
    ok = checked.where("accepted")
    last = ok.groupBy("employee_id").agg(F.max("request_id").alias("request_id")).select("request_id", F.lit(True).alias("_last"))
    outcomes = checked.join(last.hint("merge"), "request_id", "left").select(
        "request_id", "employee_id",
        F.when(~_is("_known"), F.lit(V.EMPLOYEE_NOT_FOUND))
        .when(F.col("accepted"), F.lit(V.EMPLOYEE_UPDATED))
        .otherwise(F.lit(V.EMPLOYEE_UPDATE_FAILED))
        .alias("outcome"),
        _is("_last").alias("in_force"),
    )
    employees = update_rows(
        tables.employees, ok, ["employee_id"], ["name", "email", "phone_number"], order="request_id", stamp=F.lit(as_utc(as_of))
    )
    moved = latest_change(ok.where(moves), ["employee_id"], ["department_id", "position_id"], order="request_id")
    stay = tables.assignments.join(moved.select("employee_id"), "employee_id", "left_anti")
    dates = tables.assignments.groupBy("employee_id").agg(F.min("assignment_date").alias("assignment_date"))
    single = moved.join(dates, "employee_id").select(
        "employee_id", F.col("_new_department_id").alias("department_id"), F.col("_new_position_id").alias("position_id"), "assignment_date"
    )
    return outcomes, tables.with_tables(employees=employees, assignments=stay.unionByName(single))


# ------------------------------------------------------------ departments and positions


def _settle_names(stored: DataFrame, requests: DataFrame, key: str, name: str, valid: Column) -> DataFrame:
    """``requests`` with ``_known``, ``_held`` (another row has the name then) and ``accepted``."""
    r = requests.withColumn(name, _text(name)).join(_known(stored, key, "_known"), key, "left").withColumns({
        "entity": F.coalesce(F.col(key).cast("string"), F.concat(F.lit("new "), F.col("request_id").cast("string"))),
        "claims": F.array_compact(F.array(name)),
        "eligible": (F.col(key).isNull() | _is("_known")) & valid,
    })
    names = stored.where(F.col(name).isNotNull()).select(F.col(key).cast("string").alias("entity"), F.col(name).alias("claim"))
    return r.join(settle_claims(r, names), "request_id").withColumn("_held", F.size("taken") > 0)


def _save_names(stored: DataFrame, settled: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The new table, and ``settled`` with the ids of created rows in ``key``."""
    ok = settled.where("accepted")
    created = ok.where(F.col(key).isNull()).select("request_id", name)
    numbered = dense_ids(created, [F.col("request_id")], start=next_id(stored, key), name="_new_id")
    table = update_rows(stored, ok.where(F.col(key).isNotNull()), [key], [name], order="request_id")
    with_ids = settled.join(numbered.select("request_id", "_new_id"), "request_id", "left").withColumn(key, F.coalesce(key, "_new_id"))
    return append_rows(table, numbered.select(F.col("_new_id").alias(key), name)), with_ids


def upsert_departments(tables: Tables, requests: DataFrame) -> tuple[DataFrame, Tables]:
    """Create departments (``department_id`` NULL) or rename them; names are required and unique.

    Returns ``(outcomes(request_id, outcome, department_id), new_tables)``.
    """
    creating = F.col("department_id").isNull()
    settled = _settle_names(tables.departments, requests, "department_id", "department_name", F.col("department_name").isNotNull())
    settled = settled.withColumn(
        "outcome",
        F.when(F.col("department_name").isNull(), F.lit(V.DEPARTMENT_NAME_REQUIRED))
        .when(~creating & ~_is("_known"), F.lit(V.DEPARTMENT_NOT_FOUND))
        .when(F.col("_held"), F.when(creating, F.lit(V.DEPARTMENT_NAME_TAKEN)).otherwise(F.lit(V.DEPARTMENT_UPDATE_FAILED)))
        .otherwise(F.when(creating, F.lit(V.DEPARTMENT_CREATED)).otherwise(F.lit(V.DEPARTMENT_UPDATED))),
    )
    table, settled = _save_names(tables.departments, settled, "department_id", "department_name")
    return settled.select("request_id", "outcome", "department_id"), tables.with_tables(departments=table)


def _bad_grants() -> Column:
    """Whether ``permissions`` has a null member or a level that is none of the known ones (null is allowed)."""
    levels = ["", *V.ACCESS_LEVELS]
    wrong = F.exists("permissions", lambda p: p.isNull() | ~F.coalesce(p["access_level"].isin(levels), F.lit(True)))
    return F.coalesce(wrong, F.lit(False))


def _with_grants(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """``stored`` grants with the last list given for each position in place of its own; new rows get new ids."""
    last = latest_change(accepted.where("permissions is not null"), ["position_id"], ["permissions", "request_id"], order="request_id")
    grants = last.select("position_id", "_new_request_id", F.posexplode("_new_permissions").alias("_place", "_grant")).select(
        "position_id", "_new_request_id", "_place",
        F.nullif("_grant.screen_name", F.lit("")).alias("screen_name"), F.nullif("_grant.access_level", F.lit("")).alias("access_level"),
    )
    numbered = dense_ids(grants, [F.col("_new_request_id"), F.col("_place")], start=next_id(stored, "permission_id"), name="permission_id")
    return append_rows(stored.join(last.select("position_id"), "position_id", "left_anti"), numbered.drop("_new_request_id", "_place"))


def replace_permissions(tables: Tables, requests: DataFrame) -> tuple[DataFrame, Tables]:
    """Replace each requested position's whole grant set.

    ``requests``: request_id, position_id, permissions
    (array<struct<screen_name, access_level>>, an empty list clears the set).
    An unknown position or a level outside Read, Write, Delete rejects the
    request; the last accepted request per position wins.
    """
    checked = requests.join(_known(tables.positions, "position_id", "_known"), "position_id", "left").withColumn(
        "outcome",
        F.when(F.col("permissions").isNull(), F.lit(V.INVALID_PERMISSIONS))
        .when(F.col("_known").isNull(), F.lit(V.POSITION_NOT_FOUND))
        .when(_bad_grants(), F.lit(V.PERMISSIONS_UPDATE_FAILED))
        .otherwise(F.lit(V.PERMISSIONS_UPDATED)),
    )
    table = _with_grants(tables.access_permissions, checked.where(F.col("outcome") == V.PERMISSIONS_UPDATED))
    return checked.select("request_id", "position_id", "outcome"), tables.with_tables(access_permissions=table)


def upsert_positions(tables: Tables, requests: DataFrame) -> tuple[DataFrame, Tables]:
    """Create positions (``position_id`` NULL) or update them, with unique names, all or nothing per request.

    ``requests``: request_id, position_id, position_name, permissions (NULL
    keeps the grants, any other list replaces them). Returns ``(outcomes,
    new_tables)``; outcomes has request_id, outcome, position_id and, for
    accepted requests, permission_count: the position's grants right after.
    """
    creating = F.col("position_id").isNull()
    settled = _settle_names(tables.positions, requests, "position_id", "position_name", ~_bad_grants()).withColumn(
        "outcome",
        F.when(creating & F.col("_held"), F.lit(V.POSITION_NAME_TAKEN))
        .when(creating, F.when(F.col("accepted"), F.lit(V.POSITION_CREATED)).otherwise(F.lit(V.POSITION_SAVE_FAILED)))
        .when(~_is("_known"), F.lit(V.POSITION_NOT_FOUND))
        .otherwise(F.when(F.col("accepted"), F.lit(V.POSITION_UPDATED)).otherwise(F.lit(V.POSITION_UPDATE_FAILED))),
    )
    table, settled = _save_names(tables.positions, settled, "position_id", "position_name")
    ok = settled.where("accepted").select("request_id", "position_id", "permissions")
    stored = tables.access_permissions.groupBy("position_id").agg(F.count("*").alias("_stored"))
    given = F.when(F.col("permissions").isNotNull(), F.size("permissions")).cast("long")
    counts = ok.select("request_id", "position_id", _so_far("position_id", given).alias("_given")).join(stored, "position_id", "left").select(
        "request_id", F.coalesce("_given", "_stored", F.lit(0)).cast("long").alias("permission_count")
    )
    outcomes = settled.select("request_id", "outcome", "position_id").join(counts, "request_id", "left")
    return outcomes, tables.with_tables(positions=table, access_permissions=_with_grants(tables.access_permissions, ok))


# --------------------------------------------------------------------------- log events


def append_logs(tables: Tables, events: DataFrame, as_of) -> tuple[DataFrame, Tables]:
    """Add audit events; action and user are required.

    ``events``: request_id, action, user_id, details, and optionally
    ``timestamp`` (defaults to ``as_of``; None keeps null times). Accepted events get log ids above
    the stored maximum in request order.
    """
    clock = F.lit(None if as_of is None else as_utc(as_of)).cast("timestamp")
    e = events if "timestamp" in events.columns else events.withColumn("timestamp", F.lit(None).cast("timestamp"))
    e = e.withColumn("action", _text("action"))
    checked = e.withColumn(
        "outcome",
        F.when(F.col("action").isNull() | F.col("user_id").isNull(), F.lit(V.LOG_FIELDS_REQUIRED)).otherwise(F.lit(V.ACTION_LOGGED)),
    )
    ok = checked.where(F.col("outcome") == V.ACTION_LOGGED).select(
        "request_id", "action", "user_id", F.coalesce("timestamp", clock).alias("timestamp"), "details"
    )
    numbered = dense_ids(ok, [F.col("request_id")], start=next_id(tables.system_logs, "log_id"), name="log_id")
    outcomes = checked.join(numbered.select("request_id", "log_id"), "request_id", "left").select("request_id", "log_id", "outcome")
    return outcomes, tables.with_tables(
        system_logs=append_rows(tables.system_logs, numbered.select("log_id", "action", "user_id", "timestamp", "details"))
    )


def log_check_ins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Log one CHECK_IN event per stored check-in; write the new audit log and return each request with its outcome."""
    tables = load_tables(spark, folder)
    bookings = tables.bookings.select("booking_id", F.col("employee_id").alias("user_id"))
    events = (
        tables.room_access_log.dropDuplicates(["access_log_id"])
        .join(bookings, "booking_id", "left")
        .select(
            F.col("access_log_id").alias("request_id"), F.lit("CHECK_IN").alias("action"), "user_id",
            F.col("access_time").alias("timestamp"), F.concat(F.lit('{"bookingId":'), F.col("booking_id").cast("string"), F.lit("}")).alias("details"),
        )
    )
    outcomes, new = append_logs(tables, events, None)
    target = publish(spark, {"log_outcomes": outcomes, "system_logs": new.system_logs}, out, purpose="log-check-ins")
    written = read_published(spark, target, "log_outcomes")
    return events.join(written, "request_id").select(
        F.col("request_id").alias("access_log_id"), "outcome", "log_id", "action", "user_id", "timestamp", "details"
    )


# -------------------------------------------------------------------------------- jobs


def _publish(spark: SparkSession, outcomes: DataFrame, new: dict[str, DataFrame], out: str | None, purpose: str) -> DataFrame:
    """Write the outcomes and the new tables; return the outcomes as written."""
    target = publish(spark, {"outcomes": outcomes} | new, out, purpose=purpose)
    return read_published(spark, target, "outcomes")


def create_rooms_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Create the rooms that ``room_requests`` without a room ask for."""
    requests = read_requests(spark, folder, "room_requests").where("room_id is null").drop("room_id")
    outcomes, new = create_rooms(load_tables(spark, folder), requests, P.AS_OF)
    return _publish(spark, outcomes, {"rooms": new.rooms, "room_amenities": new.room_amenities}, out, "create-rooms").select(
        "request_id", "outcome", "room_id", "is_disabled", "amenities"
    )


def update_rooms_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Carry out the ``room_requests`` that name a room."""
    requests = read_requests(spark, folder, "room_requests").where("room_id is not null")
    outcomes, new = update_rooms(load_tables(spark, folder), requests, P.AS_OF)
    return _publish(spark, outcomes, {"rooms": new.rooms, "room_amenities": new.room_amenities}, out, "update-rooms").select(
        "request_id", "room_id", "outcome", "amenities"
    )


def onboard_employees_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Onboard the people in ``employee_requests`` of type ``details`` without an employee."""
    requests = read_requests(spark, folder, "employee_requests").where("request_type = 'details' and employee_id is null")
    accounts = read_requests(spark, folder, "user_credentials")
    outcomes, new, accounts = onboard_employees(load_tables(spark, folder), accounts, requests.drop("employee_id"), P.AS_OF)
    written = {"employees": new.employees, "assignments": new.assignments, "user_credentials": accounts}
    return _publish(spark, outcomes, written, out, "onboard-employees").select("request_id", "outcome", "employee_id")


def update_employees_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Carry out the ``employee_requests`` of type ``details`` that name an employee."""
    requests = read_requests(spark, folder, "employee_requests").where("request_type = 'details' and employee_id is not null")
    outcomes, new = update_employees(load_tables(spark, folder), requests, P.AS_OF)
    return _publish(spark, outcomes, {"employees": new.employees, "assignments": new.assignments}, out, "update-employees").select(
        "request_id", "employee_id", "outcome", "in_force"
    )


def upsert_departments_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Carry out the ``org_requests`` of type ``department``."""
    requests = read_requests(spark, folder, "org_requests").where("request_type = 'department'")
    outcomes, new = upsert_departments(load_tables(spark, folder), requests.select("request_id", "department_id", "department_name"))
    return _publish(spark, outcomes, {"departments": new.departments}, out, "upsert-departments").select("request_id", "outcome", "department_id")


def upsert_positions_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Carry out the ``org_requests`` of type ``position``."""
    requests = read_requests(spark, folder, "org_requests").where("request_type = 'position'")
    outcomes, new = upsert_positions(
        load_tables(spark, folder), requests.select("request_id", "position_id", "position_name", "permissions")
    )
    written = {"positions": new.positions, "access_permissions": new.access_permissions}
    return _publish(spark, outcomes, written, out, "upsert-positions").select("request_id", "outcome", "permission_count")


def replace_permissions_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replace grants as ``org_requests`` of type ``position`` say; returns the new grant table."""
    requests = read_requests(spark, folder, "org_requests").where("request_type = 'position' and position_id is not null")
    outcomes, new = replace_permissions(load_tables(spark, folder), requests.select("request_id", "position_id", "permissions"))
    target = publish(spark, {"outcomes": outcomes, "access_permissions": new.access_permissions}, out, purpose="replace-permissions")
    return read_published(spark, target, "access_permissions").select("position_id", "screen_name", "access_level")
