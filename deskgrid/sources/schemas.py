"""Fixed schemas of the twelve stored tables.

Ids are 64-bit integers, 0/1 flags are 32-bit integers, times are UTC
instants (``TimestampType``) and everything else is text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_ID = LongType()
_FLAG = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()

SCHEMAS: dict[str, StructType] = {
    "employees": _schema(
        ("employee_id", _ID), ("name", _TEXT), ("email", _TEXT), ("phone_number", _TEXT),
        ("is_locked", _FLAG), ("created_at", _TIME), ("updated_at", _TIME),
    ),
    "departments": _schema(("department_id", _ID), ("department_name", _TEXT)),
    "positions": _schema(("position_id", _ID), ("position_name", _TEXT)),
    "assignments": _schema(
        ("employee_id", _ID), ("department_id", _ID), ("position_id", _ID),
        ("assignment_date", _TIME),
    ),
    "rooms": _schema(
        ("room_id", _ID), ("room_name", _TEXT), ("building_id", _ID), ("floor_number", _ID),
        ("capacity", _ID), ("is_disabled", _FLAG), ("room_type", _TEXT),
        ("created_at", _TIME), ("updated_at", _TIME),
    ),
    "room_amenities": _schema(("room_id", _ID), ("amenity_name", _TEXT)),
    "bookings": _schema(
        ("booking_id", _ID), ("employee_id", _ID), ("room_id", _ID), ("start_time", _TIME),
        ("end_time", _TIME), ("booking_status", _TEXT), ("secret_number", _TEXT),
        ("cancellation_reason", _TEXT), ("created_at", _TIME), ("updated_at", _TIME),
    ),
    "booking_approvals": _schema(
        ("booking_id", _ID), ("approved_by", _ID), ("approval_status", _TEXT),
        ("approval_reason", _TEXT), ("approval_time", _TIME),
    ),
    "room_access_log": _schema(("access_log_id", _ID), ("booking_id", _ID), ("access_time", _TIME)),
    "system_logs": _schema(
        ("log_id", _ID), ("action", _TEXT), ("user_id", _ID), ("timestamp", _TIME), ("details", _TEXT),
    ),
    "unlock_requests": _schema(
        ("employee_id", _ID), ("request_time", _TIME), ("requested_by", _ID),
        ("approval_status", _TEXT), ("approval_reason", _TEXT), ("approved_by", _ID),
        ("approval_time", _TIME),
    ),
    "access_permissions": _schema(
        ("permission_id", _ID), ("position_id", _ID), ("screen_name", _TEXT), ("access_level", _TEXT),
    ),
}

# Requests for bulk changes, and the sign-in accounts.
REQUEST_SCHEMAS: dict[str, str] = {
    "employee_requests": "request_id long, request_type string, employee_id long, name string, email string, "
    "phone_number string, department_id long, position_id long, username string, is_locked int, reason string",
    "room_requests": "request_id long, room_id long, room_name string, building_id long, floor_number long, "
    "capacity long, is_disabled int, amenities array<string>",
    "org_requests": "request_id long, request_type string, department_id long, department_name string, position_id long, "
    "position_name string, permissions array<struct<screen_name:string,access_level:string>>",
    "user_credentials": "user_id long, employee_id long, username string, created_at timestamp, updated_at timestamp",
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary-key columns of each table, in key order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "employees": ("employee_id",),
    "departments": ("department_id",),
    "positions": ("position_id",),
    "assignments": ("employee_id", "department_id", "position_id"),
    "rooms": ("room_id",),
    "room_amenities": ("room_id", "amenity_name"),
    "bookings": ("booking_id",),
    "booking_approvals": ("booking_id",),
    "room_access_log": ("access_log_id",),
    "system_logs": ("log_id",),
    "unlock_requests": ("employee_id", "request_time"),
    "access_permissions": ("permission_id",),
}


# Fact tables published by UTC day: (partition column, time column it is derived from).
DAY_PARTITIONS: dict[str, tuple[str, str]] = {
    "bookings": ("start_date", "start_time"),
    "room_access_log": ("access_date", "access_time"),
    "system_logs": ("log_date", "timestamp"),
}


def published_schema(name: str) -> StructType:
    """Schema of a published table, its day partition column included."""
    schema = StructType(list(SCHEMAS[name].fields))
    if name in DAY_PARTITIONS:
        schema = schema.add(StructField(DAY_PARTITIONS[name][0], DateType(), True))
    return schema
