"""Repair of broken conversations at the least cost of edits.

A sound conversation is an optional system turn, then user and assistant
turns in strict alternation, ending with an assistant. Each turn is kept,
re-roled or deleted, and empty turns are inserted. What is cheapest hangs
only on the turns' roles and faults, two characters a turn: the signature.

What is left to do from some turn on depends on the rest of the signature
alone. So signatures are read from their end, where equal rests are one
node of an automaton, and each node's cheapest edits are worked out once
for all conversations that end alike. Sorting the whole corpus by reversed
signature brings these together: a task holds only the nodes of the
signature at hand, and the next one starts from those it shares.
"""

from __future__ import annotations

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Added for a truncated turn that is not deleted.
TRUNCATED_PRICE = 3

# Grammar states, by what came last, and where each role's initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The one role of user and assistant that may come next, for turns that are re-roled or inserted.
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Costs to go and first edits of a node, by grammar state.
Node = tuple[tuple[int, ...], tuple[str, ...]]
IMPOSSIBLE = 1 << 60


def with_insertions(costs: list[int], edits: list[str]) -> Node:
    """A node's table, once insertions before its first turn are allowed too.

    Two in a row are enough: a third would repeat a grammar state. Equal costs take
    the edit that sorts first; as edits differ, no more of the rest needs comparing.
    """
    for _ in range(2):
        for state, role in WANTED.items():
            option = (costs[NEXT[state][role]] + PRICE[INSERT], INSERT)
            if option < (costs[state], edits[state]):
                costs[state], edits[state] = option
    return tuple(costs), tuple(edits)


# After the last turn: nothing more to do, or a missing reply to add.
END = with_insertions([0, IMPOSSIBLE, IMPOSSIBLE, 0], ["", "", "", ""])


def node(role: str, fault: str, rest: Node) -> Node:
    """The table of a turn that is followed by ``rest``."""
    costs, edits = [], []
    for state in NEXT:
        options = [(rest[0][state] + PRICE[DELETE], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_PRICE if fault == TRUNCATED else 0
            if role in NEXT[state]:
                options.append((rest[0][NEXT[state][role]] + PRICE[KEEP] + extra, KEEP))
            options.append((rest[0][NEXT[state][WANTED[state]]] + PRICE[REROLE] + extra, REROLE))
        cost, edit = min(options)
        costs.append(cost)
        edits.append(edit)
    return with_insertions(costs, edits)


class Planner:
    """Cheapest edits of signatures, best given in the order of their reversed text."""

    def __init__(self) -> None:
        # nodes[k] is for the last k turns.
        self.backwards, self.nodes = "", [END]

    def plan(self, backwards: str) -> tuple[int, str, list[dict]]:
        """``(cost, audit, steps)`` of a reversed signature.

        ``steps`` has one entry for each turn of the result: ``at``, which
        turn it was, from 1, or None if inserted; and ``role``, None if kept.
        """
        shared = len(commonprefix([self.backwards, backwards])) // 2
        del self.nodes[shared + 1 :]
        for at in range(2 * shared, len(backwards), 2):
            self.nodes.append(node(backwards[at + 1], backwards[at], self.nodes[-1]))
        self.backwards = backwards
        turns = left = len(self.nodes) - 1
        state, audit, steps = START, [], []
        while edit := self.nodes[left][1][state]:
            at = None if edit == INSERT else turns - left + 1
            if edit != DELETE:
                initial = backwards[2 * left - 1] if edit == KEEP else WANTED[state]
                steps.append({"at": at, "role": None if edit == KEEP else ROLES[initial]})
                state = NEXT[state][initial]
            left -= edit != INSERT
            audit.append(edit)
        return self.nodes[-1][0][START], "".join(audit), steps


def marked_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, with two characters that say its role and first fault."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = conversations.select("conv_id", "turn", text("role"), text("text")).repartition("conv_id")
    said = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(said == "", BLANK)
        .when(F.col("time") > 1, DUPLICATE)
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    # An empty role fits nowhere, as one whose initial the grammar lacks.
    mark = F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), fault).alias("mark")
    times = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "time", mark)))
    return turns.withColumn("time", times).groupBy("conv_id").agg(ordered.alias("turns"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations(conv_id, turn, role, text)``: its faults and its ``repaired`` turns.

    ``repaired`` is an array of ``(role, text)``. ``audit`` has the initial
    of each edit, Keep, Rerole, Delete or Insert; of equally cheap audits it
    is the first in ASCII order. ``gaps`` counts turn numbers that are
    missing, ``illegal`` the neighbours whose roles may not follow each other.

    Null roles and texts are one space. Null turns come first, equal turns
    are ordered by role and text, and repeated rows are duplicates. Rows with
    a null conv_id are one conversation. Extra columns are ignored. A
    conversation is held in memory whole.
    """
    mark = lambda turn, place: F.substring(turn["mark"], place, 1)
    count = lambda fault: F.size(F.filter("turns", lambda t: mark(t, 2) == fault)).cast("long")
    initials = F.transform("turns", lambda t: mark(t, 1))
    pairs = F.zip_with(initials, F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    found = marked_turns(conversations).select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"),
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        F.reverse(F.array_join("turns.mark", "")).alias("backwards"),
    )
    planned = {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(pa.struct({"at": pa.int32(), "role": pa.string()}))}

    def run(batches):
        planner = Planner()
        for batch in batches:
            plans = [planner.plan(backwards) for backwards in batch["backwards"].to_pylist()]
            columns = [pa.array([p[i] for p in plans], kind) for i, kind in enumerate(planned.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *planned])

    schema = ", ".join(f"{name} {kind}" for name, kind in found.dtypes)
    # Very many conversations may be alike in all turns; their ids spread these over tasks.
    alike = found.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards", "conv_id")
    edited = alike.mapInArrow(run, f"{schema}, cost long, audit string, steps array<struct<at:int,role:string>>")
    turn = lambda step: F.get("turns", step["at"] - 1)
    repaired = F.transform(
        "steps",
        lambda step: F.struct(
            F.coalesce(step["role"], turn(step)["role"]).alias("role"), F.coalesce(turn(step)["text"], F.lit("")).alias("text")
        ),
    )
    return edited.withColumn("repaired", repaired).drop("turns", "backwards", "steps")
