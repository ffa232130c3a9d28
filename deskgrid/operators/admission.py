"""Ordered booking admission.

Requests are decided as if one at a time in ``request_id`` order; the first
failing check gives the outcome:

1. room, start or end missing;
2. start not before end;
3. start before the request's own clock (a NULL clock passes);
4. an earlier accepted Approved booking of the room overlaps (half-open);
5. room unknown;  6. room disabled;  7. employee missing or unknown.

Otherwise the request is accepted: Pending (queued for approval) in a VIP
room, Approved elsewhere. Only Approved acceptances block later requests,
so VIP rooms, unknown rooms and disabled rooms never need ordering.

Only check 4 depends on order, and only among requests of one normal,
enabled room. Each room's time is cut into *cells* in which about equally
many requests start, and every cell is swept on its own in ``request_id``
order. A request inside one cell is decided there, unless it overlaps an
earlier one that is still open. A request that crosses cells is accepted
once all of them find its time free. What stays open goes into another round, with the
cells moved by half a cell. So a room that is booked around the clock is
spread over many tasks, while quiet rooms are done after one round.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskgrid.operators.running import with_sums_before
from deskgrid.session import ensure_checkpoint_dir, ship_by_value
from deskgrid.functions.vocabulary import (
    APPROVED,
    BOOKING_CREATED,
    BOOKING_FAILED,
    END_BEFORE_START,
    IN_THE_PAST,
    MISSING_FIELDS,
    PENDING,
    ROOM_NOT_FOUND,
    ROOM_UNAVAILABLE,
    SLOT_TAKEN,
    VIP,
    WAITING_FOR_APPROVAL,
)

# Decision codes inside the sweep (turned into outcome text in Spark).
ACCEPT, TAKEN, FAILED, OPEN = "accept", "taken", "failed", "open"

# Requests that start in one cell.
CELL = 10_000

ship_by_value(sys.modules[__name__])


def overlaps(starts: list[int], ends: list[int], s: int, e: int) -> bool:
    """Whether ``s`` to ``e`` overlaps one of the disjoint, sorted segments."""
    i = bisect_left(starts, e)
    return i > 0 and ends[i - 1] > s


def cover(starts: list[int], ends: list[int], s: int, e: int) -> None:
    """Add ``s`` to ``e`` to the segments in place, merged with all that it overlaps or touches."""
    i, j = bisect_left(ends, s), bisect_right(starts, e)
    if i < j:
        s, e = min(s, starts[i]), max(e, ends[j - 1])
    starts[i:j], ends[i:j] = [s], [e]


def sweep(
    rows: list[tuple[int, int, int, bool]],
    starts: list[int] | None = None,
    ends: list[int] | None = None,
) -> list[tuple[int, str]]:
    """Decide rows ``(request_id, start, end, employee_known)`` in id order.

    ``starts``/``ends`` hold the accepted time as disjoint, sorted segments
    and are updated in place. A half-open request overlaps a union of
    intervals exactly when it overlaps one of them, so merging touching
    intervals keeps every decision and shrinks the state of a room booked
    back to back.
    """
    starts = [] if starts is None else starts
    ends = [] if ends is None else ends
    out = []
    for request_id, s, e, known in sorted(rows, key=lambda r: r[0]):
        if overlaps(starts, ends, s, e):
            out.append((request_id, TAKEN))
        elif not known:
            out.append((request_id, FAILED))
        else:
            cover(starts, ends, s, e)
            out.append((request_id, ACCEPT))
    return out


def _sweep_cell(pdf: pd.DataFrame) -> pd.DataFrame:
    """Add what this cell can say of each request: ``decision``, OPEN while an earlier open one is in its way."""
    pdf = pdf.sort_values("request_id")
    accepted, waiting, decisions = ([], []), ([], []), []
    for s, e, known, inside, earlier in zip(*(pdf[c].tolist() for c in ("s", "e", "known", "inside", "accepted")), strict=True):
        if earlier:
            decision = ACCEPT
        elif overlaps(*accepted, s, e):
            decision = TAKEN
        elif overlaps(*waiting, s, e):
            decision = OPEN
        else:
            decision = ACCEPT if known else FAILED
        if known and decision != TAKEN:
            cover(*(accepted if earlier or (inside and decision == ACCEPT) else waiting), s, e)
        decisions.append(decision)
    return pdf.assign(decision=decisions)[["request_id", "room_id", "s", "e", "known", "accepted", "inside", "decision"]]


def in_cells(requests: DataFrame, size: int, shift: int) -> DataFrame:
    """``requests(room_id, s, e, ...)`` once for each ``cell`` that they touch, and whether they are ``inside`` it.

    Starts are counted over a room's distinct times, so a busy room costs no
    more than a quiet one with the same calendar.
    """
    bounds = F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("n")), F.struct(F.col("e").alias("t"), F.lit(0).alias("n")))
    times = requests.select("room_id", F.inline(bounds)).groupBy("room_id", "t").agg(F.sum("n").alias("n"))
    cell_of = lambda before: F.floor((before + shift) / size)
    numbered = with_sums_before(times, "room_id", "t", ["n"]).select(
        "room_id", "t", cell_of(F.col("n_before")).alias("cell"), cell_of(F.col("n_before") - F.col("n_last")).alias("cell_before")
    )
    first = numbered.select("room_id", F.col("t").alias("s"), F.col("cell").alias("first"))
    last = numbered.select("room_id", F.col("t").alias("e"), F.col("cell_before").alias("last"))
    return (
        requests.join(first, ["room_id", "s"])
        .join(last, ["room_id", "e"])
        .withColumn("inside", F.col("first") == F.col("last"))
        .withColumn("cell", F.explode(F.sequence("first", "last")))
        .drop("first", "last")
    )


def _sweep_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sweep each cell of a group on its own."""
    return pd.concat([_sweep_cell(cell) for _, cell in pdf.groupby(["room_id", "cell"], sort=False)])


def in_rounds(todo: DataFrame, sweep_cells: Callable[[pd.DataFrame], pd.DataFrame], size: int) -> DataFrame:
    """``(request_id, decision)`` of ``todo(request_id, room_id, s, e, known, ...)``, as ``sweep_cells`` decides in cells.

    ``sweep_cells`` gets whole cells, with ``inside`` and ``accepted``, and
    returns their rows with a ``decision``. Each round decides at least the
    first open request of every room, and usually nearly all. Rounds are checkpointed.
    """
    given = todo.columns
    todo = todo.withColumn("accepted", F.lit(False))
    columns = [*given, "accepted", "inside"]
    schema = ", ".join(f"{name} {kind}" for name, kind in todo.dtypes) + ", inside boolean, decision string"
    # Quiet rooms share a call; the number of groups grows with the requests, so that none gets too large.
    groups = max(int(todo.sparkSession.conf.get("spark.sql.shuffle.partitions")), todo.count() // size)
    group = F.pmod(F.xxhash64("room_id", "cell"), F.lit(groups)).alias("group")
    done, shift = [], 0
    while True:
        seen = in_cells(todo, size, shift).groupBy(group).applyInPandas(sweep_cells, schema)
        says = lambda decision: F.max(F.col("decision") == decision)
        judged = (
            seen.where("not accepted")
            .groupBy(columns)
            .agg(F.when(says(TAKEN), TAKEN).when(says(OPEN), OPEN).otherwise(F.max("decision")).alias("decision"))
            .checkpoint()
        )
        done.append(judged.where(F.col("decision") != OPEN).select("request_id", "decision"))
        if judged.where(F.col("decision") == OPEN).isEmpty():
            return reduce(DataFrame.unionByName, done)
        # An accepted request that crosses cells has yet to be seen by those it blocks.
        crossing = (F.col("decision") == ACCEPT) & ~F.col("inside")
        todo = judged.where((F.col("decision") == OPEN) | crossing).select(*given, (F.col("decision") == ACCEPT).alias("accepted"))
        shift = size // 2 - shift


def decide_in_order(requests: DataFrame, size: int = CELL) -> DataFrame:
    """``(request_id, decision)`` for ``requests(request_id, room_id, s, e, known)`` of normal, enabled rooms.

    Of several requests for exactly the same time, only the first by a known
    employee can be accepted; later ones are TAKEN at once, whether it is
    accepted or in the way of an accepted one itself.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    requests = requests.checkpoint()
    slot = ["room_id", "s", "e"]
    first = requests.where("known").groupBy(slot).agg(F.min("request_id").alias("first"))
    later = F.coalesce(F.col("request_id") > F.col("first"), F.lit(False))
    marked = requests.join(first, slot, "left").withColumn("later", later).drop("first")
    decided = in_rounds(marked.where("not later").select("request_id", *slot, "known"), _sweep_cells, size)
    return decided.unionByName(marked.where("later").select("request_id", F.lit(TAKEN).alias("decision")))


def classify(requests: DataFrame, rooms: DataFrame, employees: DataFrame) -> DataFrame:
    """Requests with the order-free checks applied.

    Adds ``static`` (the outcome of checks 1-3, else NULL), ``kind`` (one of
    ``sweep``, ``vip``, ``unknown_room``, ``disabled``) and ``known``.
    """
    room_info = rooms.select(
        "room_id",
        F.lit(True).alias("_room_known"),
        F.coalesce(F.col("is_disabled") == 1, F.lit(False)).alias("_disabled"),
        F.coalesce(F.col("room_type") == F.lit(VIP), F.lit(False)).alias("_vip"),
    )
    people = employees.select("employee_id", F.lit(True).alias("known"))
    r = (
        requests.join(room_info, "room_id", "left")
        .join(people, "employee_id", "left")
        .withColumn("known", F.coalesce("known", F.lit(False)))
    )
    static = (
        F.when(F.col("room_id").isNull() | F.col("start_time").isNull() | F.col("end_time").isNull(), F.lit(MISSING_FIELDS))
        .when(F.col("start_time") >= F.col("end_time"), F.lit(END_BEFORE_START))
        .when(F.coalesce(F.col("start_time") < F.col("clock"), F.lit(False)), F.lit(IN_THE_PAST))
    )
    kind = (
        F.when(F.col("_room_known").isNull(), F.lit("unknown_room"))
        .when(F.col("_disabled"), F.lit("disabled"))
        .when(F.col("_vip"), F.lit("vip"))
        .otherwise(F.lit("sweep"))
    )
    return r.withColumn("static", static).withColumn("kind", kind).drop("_room_known", "_disabled", "_vip")


def decide(
    requests: DataFrame,
    rooms: DataFrame,
    employees: DataFrame,
    blocked: DataFrame | None = None,
    cell: int = CELL,
) -> DataFrame:
    """``(request_id, outcome, booking_status, approval_status)`` for every request.

    ``requests`` has ``request_id, employee_id, room_id, start_time,
    end_time, clock``. ``blocked``, when given, is a DataFrame of request ids
    that already overlap stored Approved bookings and so fail check 4 first.
    ``cell`` is the number of requests that start in one cell; it never
    changes the result.
    """
    c = classify(requests, rooms, employees)
    if blocked is not None:
        c = c.join(blocked.select("request_id", F.lit(True).alias("_blocked")), "request_id", "left")
    else:
        c = c.withColumn("_blocked", F.lit(None).cast("boolean"))
    c = c.withColumn(
        "static", F.when(F.col("static").isNull() & F.coalesce("_blocked", F.lit(False)), F.lit(SLOT_TAKEN)).otherwise(F.col("static"))
    )
    participants = c.where(F.col("static").isNull() & (F.col("kind") == "sweep")).select(
        "request_id", "room_id", F.unix_micros("start_time").alias("s"), F.unix_micros("end_time").alias("e"), "known"
    )
    decisions = decide_in_order(participants, cell)
    out = c.select("request_id", "static", "kind", "known").join(decisions, "request_id", "left").select(
        "request_id",
        F.when(F.col("static").isNotNull(), F.col("static"))
        .when(F.col("kind") == "unknown_room", F.lit(ROOM_NOT_FOUND))
        .when(F.col("kind") == "disabled", F.lit(ROOM_UNAVAILABLE))
        .when(F.col("decision") == TAKEN, F.lit(SLOT_TAKEN))
        .when(~F.col("known"), F.lit(BOOKING_FAILED))
        .otherwise(F.lit(BOOKING_CREATED))
        .alias("outcome"),
        F.when(F.col("static").isNull(), F.col("kind")).alias("kind"),
    )
    created = F.col("outcome") == BOOKING_CREATED
    return out.select(
        "request_id",
        "outcome",
        F.when(created, F.when(F.col("kind") == "vip", F.lit(PENDING)).otherwise(F.lit(APPROVED))).alias("booking_status"),
        F.when(created & (F.col("kind") == "vip"), F.lit(WAITING_FOR_APPROVAL)).alias("approval_status"),
    )
