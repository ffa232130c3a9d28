"""Interval-overlap joins on (room, time bucket).

Overlap between two bookings of a room is a range condition, which Spark
would otherwise evaluate as a nested loop per room. Here each interval is
exploded to the fixed-width time buckets its closed span touches, the sides
are equi-joined on ``(room_id, bucket)`` - a hash or sort-merge join that
Spark can partition and AQE can split when a room is hot - and the exact
half-open test runs on the candidate pairs. A pair is kept only in the
bucket holding the later of the two starts, so each pair is found once
however many buckets the intervals share. Intervals of any length work;
long ones simply explode to more buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def bucket_of(t: Column, width: int) -> Column:
    return F.floor(F.unix_seconds(t) / F.lit(width)).cast("long")


def with_buckets(df: DataFrame, start: str, end: str, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per bucket touched by the closed span between ``start`` and ``end``.

    The span runs from the lesser to the greater of the two times, so an
    inverted interval still lands in every bucket where it could satisfy the
    half-open overlap test. Rows with a NULL time are dropped.
    """
    lo = bucket_of(F.least(F.col(start), F.col(end)), width)
    hi = bucket_of(F.greatest(F.col(start), F.col(end)), width)
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull()).withColumn(
        "bucket", F.explode(F.sequence(lo, hi))
    )


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    width: int = DEFAULT_BUCKET_SECONDS,
    extra: Column | None = None,
) -> DataFrame:
    """Pairs of rows of the same room whose intervals overlap, half-open.

    ``left`` has columns ``room_id, l_start, l_end`` (plus any others) and
    ``right`` has ``room_id, r_start, r_end`` (plus any others). A pair
    qualifies when ``r_start < l_end`` and ``r_end > l_start``; ``extra`` adds
    a further condition. Each qualifying pair appears exactly once.
    """
    lb = with_buckets(left.where(F.col("room_id").isNotNull()), "l_start", "l_end", width)
    rb = with_buckets(right.where(F.col("room_id").isNotNull()), "r_start", "r_end", width)
    cond = (
        (F.col("r_start") < F.col("l_end"))
        & (F.col("r_end") > F.col("l_start"))
        & (F.col("bucket") == bucket_of(F.greatest(F.col("l_start"), F.col("r_start")), width))
    )
    if extra is not None:
        cond = cond & extra
    return lb.join(rb, ["room_id", "bucket"]).where(cond).drop("bucket")
