"""Data-quality audit, table publishing and streaming ingestion on hand-made rows."""

from __future__ import annotations

import os
import tempfile


from builders import frame, rows, t, tables
from deskgrid.plans import quality
from deskgrid.sources import sinks
from deskgrid.sources.schemas import SCHEMAS
from deskgrid.streaming.logs import ingest_logs


def finish(queries):
    for query in queries:
        query.awaitTermination()


def test_audit_finds_every_rule(spark):
    tb = tables(
        spark,
        employees=[
            {"employee_id": 1, "email": "a@x", "is_locked": 0, "phone_number": "1" * 21},
            {"employee_id": 2, "email": "a@x", "is_locked": 2},
            {"employee_id": 2, "email": None, "is_locked": None},
        ],
        departments=[{"department_id": 1, "department_name": "D"}],
        assignments=[{"employee_id": 1, "department_id": 5, "position_id": None}],
        bookings=[{"booking_id": 1, "employee_id": 1, "room_id": 9, "booking_status": "Done"}],
        booking_approvals=[{"booking_id": 1, "approval_status": "Rejected"}, {"booking_id": 8, "approval_status": "Maybe"}],
        unlock_requests=[{"employee_id": 1, "request_time": t("2024-01-01 10:00:00")},
                         {"employee_id": 1, "request_time": t("2024-01-01 10:00:00")}],
        system_logs=[{"log_id": 1, "details": "x" * 4001}],
    )
    got = {(r["table_name"], r["rule"], r["key"]) for r in rows(quality.audit_constraints(tb))}
    assert got == {
        ("employees", "pk", "2"),
        ("employees", "unique:email", "1"),
        ("employees", "unique:email", "2"),
        ("employees", "check:is_locked", "2"),
        ("employees", "length:phone_number", "1"),
        ("assignments", "fk:department_id", "1|5|"),
        ("bookings", "check:booking_status", "1"),
        ("bookings", "fk:room_id", "1"),
        ("booking_approvals", "check:approval_status", "8"),
        ("booking_approvals", "fk:booking_id", "8"),
        ("unlock_requests", "pk", "1|2024-01-01 10:00:00"),
        ("system_logs", "length:details", "1"),
    }


def test_publish_partitions_fact_tables_and_writes_repeats_once(spark):
    tb = tables(
        spark,
        system_logs=[
            {"log_id": 1, "action": "A", "user_id": 1, "timestamp": t("2024-01-01 10:00")},
            {"log_id": 1, "action": "A", "user_id": 1, "timestamp": t("2024-01-01 10:00")},
            {"log_id": 2, "action": "A", "user_id": 1, "timestamp": None},
        ],
        bookings=[{"booking_id": 1, "start_time": t("2024-02-02 09:00")}],
    )
    out = os.path.join(tempfile.mkdtemp(prefix="publish-", dir="/tmp"), "tables")
    counts = {r["table_name"]: r["rows_written"] for r in rows(sinks.write_tables(spark, tb, out))}
    assert counts["system_logs"] == 2 and counts["bookings"] == 1 and counts["employees"] == 0
    days = {d for d in os.listdir(os.path.join(out, "system_logs")) if d.startswith("log_date=")}
    assert days == {"log_date=2024-01-01", "log_date=__HIVE_DEFAULT_PARTITION__"}
    assert "start_date=2024-02-02" in os.listdir(os.path.join(out, "bookings"))


def test_log_stream_drops_repeats_across_batches_and_restarts_cleanly(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    feed = os.path.join(work, "feed")
    batches = [
        [{"log_id": 1, "action": "LOGIN", "user_id": 1, "timestamp": t("2024-01-01 10:00"), "details": "a"},
         {"log_id": 2, "action": "", "user_id": 1, "timestamp": t("2024-01-01 10:00"), "details": "b"}],
        [{"log_id": 1, "action": "LOGIN", "user_id": 1, "timestamp": t("2024-01-01 10:00"), "details": "a"},
         {"log_id": 3, "action": "LOGOUT", "user_id": None, "timestamp": None, "details": "c"},
         {"log_id": 4, "action": "LOGOUT", "user_id": 2, "timestamp": t("2023-12-30 23:00"), "details": "late"}],
        [{"log_id": 5, "action": "LOGIN", "user_id": 2, "timestamp": None, "details": "no time"},
         {"log_id": 5, "action": "LOGIN", "user_id": 2, "timestamp": None, "details": "no time"}],
    ]

    def start():
        stream = spark.readStream.schema(SCHEMAS["system_logs"]).option("maxFilesPerTrigger", 1).parquet(feed)
        return ingest_logs(stream, f"{work}/logs", f"{work}/quarantine", f"{work}/ckpt")

    for i, batch in enumerate(batches):
        frame(spark, "system_logs", batch).coalesce(1).write.mode("append").parquet(feed)
        finish(start())
    finish(start())
    kept = {r["log_id"]: r for r in rows(spark.read.parquet(f"{work}/logs"))}
    assert sorted(kept) == [1, 4, 5]
    assert str(kept[4]["log_date"]) == "2023-12-30" and kept[5]["log_date"] is None
    held = {r["log_id"]: r["outcome"] for r in rows(spark.read.parquet(f"{work}/quarantine"))}
    assert held == {2: "Action and userId are required", 3: "Action and userId are required"}


def test_tables_load_from_other_file_formats(spark, sf0001):
    from deskgrid.sources.tables import TABLE_NAMES, load_tables, read_table

    folder = tempfile.mkdtemp(prefix="formats-", dir="/tmp")
    for name in TABLE_NAMES:
        read_table(spark, sf0001, name).write.json(os.path.join(folder, f"{name}.json"))
    from_json = load_tables(spark, folder, fmt="json")
    from_parquet = load_tables(spark, sf0001)
    assert from_json.bookings.count() == from_parquet.bookings.count()
    assert from_json.bookings.exceptAll(from_parquet.bookings).count() == 0


def test_a_replayed_micro_batch_adds_nothing(spark):
    work = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    feed = os.path.join(work, "feed")
    rows_in = [{"log_id": i, "action": "LOGIN", "user_id": 1, "timestamp": t("2024-01-01 10:00"), "details": str(i)} for i in range(5)]
    frame(spark, "system_logs", rows_in).coalesce(1).write.mode("append").parquet(feed)

    def start():
        stream = spark.readStream.schema(SCHEMAS["system_logs"]).parquet(feed)
        return ingest_logs(stream, f"{work}/logs", f"{work}/quarantine", f"{work}/ckpt")

    finish(start())
    commits = os.path.join(work, "ckpt", "accepted", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # Both files were made by this test's stream; without them Spark runs that batch again.
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    finish(start())
    assert sorted(r["log_id"] for r in rows(spark.read.parquet(f"{work}/logs"))) == [0, 1, 2, 3, 4]


def test_results_publish_as_json(spark):
    from deskgrid.sources.sinks import publish, read_published

    df = spark.createDataFrame([(1, "a"), (2, None)], "room_id long, outcome string")
    folder = publish(spark, {"outcomes": df}, os.path.join(tempfile.mkdtemp(prefix="json-", dir="/tmp"), "out"), fmt="json")
    back = read_published(spark, folder, "outcomes", fmt="json")
    assert sorted((r["room_id"], r["outcome"]) for r in back.collect()) == [(1, "a"), (2, None)]


def test_audit_deals_keys_of_large_tables_over_all_partitions(spark):
    tb = tables(
        spark, employees=[{"employee_id": 1}, {"employee_id": 1}], bookings=[{"booking_id": 5, "employee_id": 2}, {"booking_id": 6}],
        room_access_log=[{"access_log_id": 7, "booking_id": 5}, {"access_log_id": 8, "booking_id": 9}],
    )
    found = quality.audit_constraints(tb)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("bookings", "fk:employee_id", "5"), ("employees", "pk", "1"), ("room_access_log", "fk:booking_id", "8"),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    for key in ("employee_id", "booking_id", "access_log_id", "log_id"):
        assert any(f"hashpartitioning({key}#" in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines()), key
