"""Data-quality audit of the stored schema's rules.

One row per distinct ``(table_name, rule, key)`` violation, where ``key`` is
the offending row's key values joined by ``|`` (times as
``yyyy-MM-dd HH:mm:ss``). Every rule is a set operation: duplicate keys by
partially aggregated counts, uniqueness by a count per value joined back,
checks by filters, foreign keys by anti joins to the parent. NULL passes
every rule except the primary key.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from deskgrid.functions.vocabulary import ACCESS_LEVELS, APPROVAL_STATUSES, BOOKING_STATUSES
from deskgrid.sources.schemas import PRIMARY_KEYS, SCHEMAS
from deskgrid.sources.tables import Tables, load_tables

UNIQUE = {"employees": ["email"], "departments": ["department_name"], "positions": ["position_name"]}

CHECKS: dict[str, list[tuple[str, tuple]]] = {
    "employees": [("is_locked", (0, 1))],
    "rooms": [("is_disabled", (0, 1))],
    "bookings": [("booking_status", BOOKING_STATUSES)],
    "booking_approvals": [("approval_status", APPROVAL_STATUSES)],
    "access_permissions": [("access_level", ACCESS_LEVELS)],
}

# (child table, child column, parent table, parent key)
FOREIGN_KEYS = [
    ("assignments", "employee_id", "employees", "employee_id"),
    ("assignments", "department_id", "departments", "department_id"),
    ("assignments", "position_id", "positions", "position_id"),
    ("bookings", "employee_id", "employees", "employee_id"),
    ("bookings", "room_id", "rooms", "room_id"),
    ("booking_approvals", "booking_id", "bookings", "booking_id"),
    ("booking_approvals", "approved_by", "employees", "employee_id"),
    ("room_amenities", "room_id", "rooms", "room_id"),
    ("room_access_log", "booking_id", "bookings", "booking_id"),
    ("access_permissions", "position_id", "positions", "position_id"),
]

# Tables that grow with the staff or with use.
LARGE = ("employees", "assignments", "bookings", "booking_approvals", "room_access_log", "system_logs", "user_credentials")

# Longest text allowed per column, in characters.
LENGTHS: dict[str, dict[str, int]] = {
    "employees": {"name": 100, "email": 100, "phone_number": 20},
    "departments": {"department_name": 100},
    "positions": {"position_name": 100},
    "rooms": {"room_name": 100},
    "room_amenities": {"amenity_name": 100},
    "bookings": {"booking_status": 20, "cancellation_reason": 255},
    "booking_approvals": {"approval_status": 20, "approval_reason": 255},
    "system_logs": {"action": 100, "details": 4000},
    "unlock_requests": {"approval_status": 20, "approval_reason": 255},
    "access_permissions": {"screen_name": 100, "access_level": 10},
}


def key_text(table: str) -> Column:
    """The row's primary-key values as text joined by ``|``."""
    return values_text(PRIMARY_KEYS[table], SCHEMAS[table])


def values_text(names: Iterable[str], schema: StructType) -> Column:
    """Values as text joined by ``|``; NULL reads as empty text."""
    parts = []
    for name in names:
        c = F.col(name)
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss") if isinstance(schema[name].dataType, TimestampType) else c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("|", *parts)


def _violations(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key_text(table).alias("key"))


def dealt(df: DataFrame, table: str, *key: str) -> DataFrame:
    """``df``, rows of ``table``, dealt by ``key`` over all shuffle partitions if the table may be large.

    Ids compress so well that partitions merged by their size, as Spark does
    unless their number is given, would hold many millions of them.
    """
    if table not in LARGE:
        return df
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def audit_constraints(tables: Tables) -> DataFrame:
    """Every violation of the key, unique, check, foreign-key and length rules."""
    t = dict(tables.items())
    found: list[DataFrame] = []
    for table, key in PRIMARY_KEYS.items():
        dup = dealt(t[table].select(*key), table, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        found.append(_violations(dup, table, "pk"))
    for table, columns in UNIQUE.items():
        for col in columns:
            taken = (
                t[table].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(col)
            )
            found.append(_violations(t[table].join(taken, col, "left_semi"), table, f"unique:{col}"))
    for table in sorted(set(CHECKS) | set(LENGTHS)):
        found.append(_row_rules(t[table], table))
    for child, col, parent, pkey in FOREIGN_KEYS:
        parents = dealt(t[parent].select(F.col(pkey).alias(col)), parent, col)
        children = t[child].where(F.col(col).isNotNull()).select(*{*PRIMARY_KEYS[child], col})
        if parent in LARGE:
            # Only the parents of a partition are held; children stream past, however many share one.
            parents, children = parents.hint("shuffle_hash"), dealt(children, child, col)
        orphans = children.join(parents, col, "left_anti")
        found.append(_violations(orphans, child, f"fk:{col}"))
    return reduce(DataFrame.unionByName, found).distinct()


def broken_rules(checks: list[tuple[str, tuple]], lengths: dict[str, int]) -> Column:
    """The names of the check and length rules that a row breaks, as an array."""
    named: list[Column] = []
    for col, allowed in checks:
        named.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*allowed), F.lit(f"check:{col}")))
    for col, limit in lengths.items():
        named.append(F.when(F.char_length(col) > F.lit(limit), F.lit(f"length:{col}")))
    return F.array_compact(F.array(*named).cast("array<string>"))


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """Check and length rules of one table in a single pass over it."""
    broken = broken_rules(CHECKS.get(table, []), LENGTHS.get(table, {}))
    return df.select(
        F.lit(table).alias("table_name"), F.explode(broken).alias("rule"), key_text(table).alias("key")
    )


def audit_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_constraints(load_tables(spark, folder))
