"""Conversations as training examples: one for each assistant reply, with all before it as context.

A turn is written as::

    <turn ROLE>
    TEXT</turn>

so a text must hold neither mark. Where it does, a backslash is put behind
the ``<``, and one more where there are backslashes already; taking one away
gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def header(role: Column) -> Column:
    """The role is URL-encoded, which leaves plain names as they are."""
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, text, loss_begin, loss_end)``, an example for each assistant turn.

    Takes ``(conv_id, turn, role, text)``. ``text`` holds the first
    ``n_turns`` turns, and only the characters from ``loss_begin`` to before
    ``loss_end``, the last reply, are trained on. Turns after the last reply
    give one more example with nothing to train on, so no turn is lost. Null
    roles and texts are empty. Turns with equal numbers are ordered by role
    and text, repeated rows are repeated turns, and a null conv_id is one
    conversation. Extra columns are ignored.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(header(t["role"]), escaped(t["text"]), F.lit(END)))
    last = F.element_at("turns", F.col("n_turns"))
    reply = last["role"] == "assistant"
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == F.size("turns")) | (F.element_at("turns", i)["role"] == "assistant"))
    return (
        whole.withColumn("written", written)
        .withColumn("n_turns", F.explode(ends))
        .withColumn("text", F.array_join(F.slice("written", F.lit(1), F.col("n_turns")), ""))
        .withColumn("loss_end", F.length("text") - len(END))
        .withColumn("loss_begin", F.when(reply, F.col("loss_end") - F.length(escaped(last["text"]))).otherwise(F.col("loss_end")))
        .select("conv_id", "n_turns", "text", "loss_begin", "loss_end")
    )


def read_turns(text: Column) -> Column:
    """An array of ``(role, text)`` from formatted text."""
    parts = F.split(text, END, -1)
    begin = lambda part: F.locate(">\n", part)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            F.url_decode(F.substring(part, F.lit(7), begin(part) - 7)).alias("role"),
            unescaped(F.substring(part, begin(part) + 2, F.length(part))).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their text: its turns and the text trained on."""
    trained = unescaped(F.substring("text", F.col("loss_begin") + 1, F.col("loss_end") - F.col("loss_begin")))
    by_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("whole"),
        F.sort_array(F.collect_list(F.struct("n_turns", trained.alias("text")))).alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = read_turns(F.col("whole"))
    loss = F.array_join(F.col("trained.text"), "")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return by_conversation.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
