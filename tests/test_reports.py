"""Utilisation and lock reports on small hand-made tables."""

from __future__ import annotations

import pytest

from builders import rows, tables

ROOMS = [
    {"room_id": 1, "room_name": "Hall", "is_disabled": 0, "room_type": "Normal"},
    {"room_id": 2, "room_name": "Idle", "is_disabled": 1, "room_type": "VIP"},
]


def test_rates_round_half_up_exactly(spark):
    # 201 uses over 200 counted bookings is impossible, so test the helper on a frame.
    from pyspark.sql import functions as F

    from deskgrid.functions.expressions import half_up_ratio, pct

    df = spark.createDataFrame([(201, 200), (1, 0), (1, 8), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b")).collect()]
    assert got == [1.01, None, 0.13, 0.67]
    assert [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()] == [100.5, None, 12.5, 66.67]
