"""Running sums over the distinct times of many groups, of which a few may be very busy.

A window over a whole group would send all its times through one task. Here
each group's times are summed by day first; the sums of earlier days are
added to running sums inside each day. So no window holds more than one
day's times of a group, or one row for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600 * 1_000_000


def with_sums_before(times: DataFrame, group: str, at: str, values: list[str], span: int = DAY) -> DataFrame:
    """``times`` with ``v_before`` and ``v_last`` for each ``v`` of ``values``.

    ``at`` is a long and unique within its group. ``v_before`` sums ``v`` over
    all earlier rows of the group; ``v_last`` is that of the row just
    before, 0 for the first. ``span`` changes the work, never the result.
    """
    times = times.withColumn("span", F.floor(F.col(at) / span))
    spans = times.groupBy(group, "span").agg(
        *[F.sum(v).alias(f"{v}_sum") for v in values], *[F.max_by(v, at).alias(f"{v}_latest") for v in values]
    )
    by_span = Window.partitionBy(group).orderBy("span")
    earlier = spans.select(
        group,
        "span",
        *[F.coalesce(F.sum(f"{v}_sum").over(by_span.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"{v}_sum") for v in values],
        *[F.coalesce(F.lag(f"{v}_latest").over(by_span), F.lit(0)).alias(f"{v}_latest") for v in values],
    )
    inside = Window.partitionBy(group, "span").orderBy(at)
    so_far = lambda v: F.coalesce(F.sum(v).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return times.join(earlier, [group, "span"]).select(
        *[c for c in times.columns if c != "span"],
        *[(F.col(f"{v}_sum") + so_far(v)).alias(f"{v}_before") for v in values],
        *[F.coalesce(F.lag(v).over(inside), F.col(f"{v}_latest")).alias(f"{v}_last") for v in values],
    )
