"""Who may hold a unique value, when many requests take and free values in turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskgrid.session import ensure_checkpoint_dir

FIRST = -(1 << 63)


def _taken(requests: DataFrame, accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """``(request_id, taken)``: claims that others hold just before a request, were ``accepted`` the accepted ones."""
    in_turn = Window.partitionBy("entity").orderBy("request_id")
    later = accepted.select(
        "entity", "claims", F.col("request_id").alias("since"), F.lead("request_id").over(in_turn).alias("until")
    ).select("entity", F.explode("claims").alias("claim"), "since", "until")
    first = accepted.groupBy("entity").agg(F.min("request_id").alias("until"))
    before = stored.join(first.hint("merge"), "entity", "left").select("entity", "claim", F.lit(FIRST).alias("since"), "until")
    held = later.unionByName(before)
    changes = held.select("entity", "claim", F.col("since").alias("at"), F.lit(1).alias("change")).unionByName(
        held.where("until is not null").select("entity", "claim", F.col("until").alias("at"), F.lit(-1).alias("change"))
    )
    asked = requests.select("entity", F.explode("claims").alias("claim"), F.col("request_id").alias("at"), F.lit(0).alias("change"))
    # A request sees what holds before its own changes, so questions sort first.
    order = [F.col("at"), F.col("change") != 0]
    so_far = (Window.unboundedPreceding, Window.currentRow)
    everyone = F.sum("change").over(Window.partitionBy("claim").orderBy(*order).rowsBetween(*so_far))
    itself = F.sum("change").over(Window.partitionBy("claim", "entity").orderBy(*order).rowsBetween(*so_far))
    return (
        changes.unionByName(asked)
        .withColumn("others", everyone - itself)
        .where("change = 0 and others > 0")
        .groupBy(F.col("at").alias("request_id"))
        .agg(F.collect_set("claim").alias("taken"))
    )


def settle_claims(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Accept requests one at a time by ``request_id``, as far as their claims are free.

    ``requests``: request_id (unique), entity string, claims array<string>
    (distinct, no nulls), eligible boolean. ``stored``: entity, claim. An
    accepted request gives its entity these claims instead of all it held.
    A request is accepted if it is eligible and no other entity holds any of
    its claims at that moment. Returns ``(request_id, accepted, taken)``,
    ``taken`` listing the claims others held, also for ineligible requests.

    Decisions start as "all eligible ones" and are worked out again from
    each other until none changes. A decision depends on earlier requests
    only, so the result is that of the requests in turn, and rounds are no
    more than the longest chain of decisions that hang on each other.
    Joins are merge joins, as a broadcast in each round would send all
    requests through the driver again and again.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    requests = requests.select("request_id", "entity", "claims", "eligible").checkpoint()
    wanted = requests.select(F.explode("claims").alias("claim")).distinct()
    stored = stored.select("entity", "claim").distinct().join(wanted.hint("merge"), "claim", "left_semi").checkpoint()
    state = requests.withColumn("accepted", F.col("eligible"))
    while True:
        taken = _taken(requests, state.where("accepted"), stored)
        after = (
            state.withColumnRenamed("accepted", "before")
            .join(taken.hint("merge"), "request_id", "left")
            .withColumn("accepted", F.col("eligible") & F.col("taken").isNull())
            .checkpoint()
        )
        if after.where("accepted <> before").isEmpty():
            return after.select("request_id", "accepted", F.coalesce("taken", F.array().cast("array<string>")).alias("taken"))
        state = after.drop("before", "taken")


def first_come(rows: DataFrame, order: str, values: list[str]) -> DataFrame:
    """The ``rows`` that get all their values when they are taken in ``order`` and each value goes to one row.

    A row that lacks one of its values takes none, so the others stay free.
    NULL is no value. ``order`` is distinct and may be a struct. Each round
    settles every row that is first for all its values, and those that it
    shuts out; one round is enough where rows have one value each.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    waiting = rows.select(order, *values).checkpoint()
    got = waiting.where("false")
    while not waiting.isEmpty():
        ranked, first_for_all = waiting, F.lit(True)
        for value in values:
            first = waiting.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(order).alias(f"first {value}"))
            ranked = ranked.join(first, value, "left")
            first_for_all &= F.col(value).isNull() | (F.col(order) == F.col(f"first {value}"))
        settled = ranked.where(first_for_all).select(order, *values).checkpoint()
        got = got.unionByName(settled)
        waiting = waiting.join(settled, order, "left_anti")
        for value in values:
            waiting = waiting.join(settled.select(value), value, "left_anti")
        waiting = waiting.checkpoint()
    return got
