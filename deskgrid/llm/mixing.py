"""Mixing the sources of a corpus to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. The slots' points,
multiples of the golden ratio modulo one, spread evenly, so any stretch of
the sequence holds each source close to its share. A source's r-th slot
takes the r-th block of its shuffled documents, from the start again after
the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskgrid.llm.rows import KEY, row_key, rows_with
from deskgrid.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
BLOCK = 32
# Parts of a source that are summed apart, and cells by which a slot's point finds its source.
PARTS = 4096
# 2^32 divided by the golden ratio.
GOLDEN = 2654435769


def word_count(text: str = "text") -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``(source_no, source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code-point order, null last, take ``weights`` in turn, and
    share out ``share`` times all words by weight. None gets more than
    ``repeats`` times its own size; what it cannot take goes to the others
    by weight. So each target is the smaller of that limit and ``level``
    times the weight, where ``level`` is found by filling up the sources in
    the order of the level at which they are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    all_rows = Window.partitionBy()
    by_full = Window.orderBy("full_at", "source_no")
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    others = by_full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(others)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_rows))
        .select("source_no", "source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def before_each(rows: DataFrame, value: str, name: str, *order: str) -> DataFrame:
    """``rows`` with the sum ``name`` of ``value`` over the earlier rows of the same source.

    ``part`` must rise with ``order``. Each part is summed in its own window
    and the few part totals in another, so a large source is spread out.
    """
    earlier = lambda window: F.coalesce(F.sum("v").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("v", F.col(value) if value else F.lit(1))
    parts = rows.groupBy("source_no", "part").agg(F.sum("v").alias("v"))
    starts = parts.select("source_no", "part", earlier(Window.partitionBy("source_no").orderBy("part")).alias("part_start"))
    within = rows.withColumn(name, earlier(Window.partitionBy("source_no", "part").orderBy(*order)))
    return within.join(starts, ["source_no", "part"]).withColumn(name, F.col(name) + F.col("part_start")).drop("part_start", "v")


def schedule(spark: SparkSession, targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(slot, source_no, turn)``: which source each slot belongs to, and which of its slots it is, from 0."""
    total = targets.agg(F.sum("target")).first()[0] or 0
    slots = round(total / block)
    upto = F.sum("target").over(Window.orderBy("source_no")) / F.lit(float(total or 1))
    shares = (
        targets.withColumn("upto", upto)
        .withColumn("above", F.lag("upto", 1, 0.0).over(Window.orderBy("source_no")))
        .where("upto > above")
        .withColumn("upto", F.when(F.lead("upto").over(Window.orderBy("source_no")).isNull(), 1.0).otherwise(F.col("upto")))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("above") * PARTS), F.floor(F.col("upto") * PARTS))))
    )
    point = F.pmod((F.col("id") % (1 << 31)) * GOLDEN, F.lit(1 << 32)) / F.lit(float(1 << 32))
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * PARTS))
    owned = points.join(shares, "cell").where("above <= point and point < upto")
    numbered = owned.select("slot", "source_no", F.floor(F.col("slot") * PARTS / max(slots, 1)).alias("part"))
    return before_each(numbered, "", "turn", "slot").drop("part")


def mix(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs(doc_id, text, source)``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included, at most ``repeats`` times ``size``. Null and empty texts have
    size 0 and are never taken. Repeated rows are documents of their own.
    The result depends on the rows and the seed only.
    """
    return taken_words(docs, **options).select("doc_id", "size", "source_size", "target", "taken")


def taken_words(docs: DataFrame, seed: int = 1, block: int = BLOCK, repeats: int = REPEATS, **options) -> DataFrame:
    """The rows of ``mix``, with the key that tells documents apart."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    place = F.xxhash64("doc_id", F.lit(seed))
    sizes = docs.select(
        "doc_id", "source", word_count().alias("size"), place.alias("place"), *row_key("text", "source")
    ).checkpoint()
    targets = source_targets(sizes, repeats=repeats, **options).checkpoint()
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
    spread = known.withColumn("part", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * PARTS))
    placed = before_each(spread, "size", "start", "place", "doc_id", "size", "row_hash").where("size > 0")

    blocks = F.ceil(F.col("source_size") / block)
    takes = (
        schedule(spark, targets, block)
        .join(targets, "source_no")
        .where(F.col("turn") < blocks * repeats)
        .groupBy("source_no", (F.col("turn") % blocks).alias("block"))
        .agg(F.count("*").alias("times"))
    )
    end = F.col("start") + F.col("size")
    row = ["doc_id", "size", "source_no", "start", *KEY]
    pieces = placed.select(*row, F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block"))
    inside = F.least(end, (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    taken = pieces.join(takes, ["source_no", "block"], "left").groupBy(*row).agg(
        F.sum(inside * F.coalesce("times", F.lit(0))).cast("long").alias("taken")
    )
    result = ["doc_id", "size", "source_size", "target", "taken", *KEY]
    return taken.join(targets, "source_no").select(result).unionByName(
        known.where("size = 0").withColumn("taken", F.lit(0).cast("long")).select(result)
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them, with all their columns.

    A document comes as often as all its words are taken; if its first words
    are taken once more, these come as a shorter text. So each source has
    exactly the words that ``mix`` takes from it. Documents of which nothing
    is taken, as those without words, are left out. Rows without doc_id are documents like
    others; rows equal in doc_id, text and source are taken together.
    """
    taken = taken_words(docs, **options).where("taken > 0").groupBy(KEY).agg(F.sum("taken").alias("taken"), F.first("size").alias("size"))
    whole = F.call_function("div", F.col("taken"), F.col("size"))
    more = F.col("taken") % F.col("size")
    turns = rows_with(docs, taken, "text", "source").withColumn("whole", whole).withColumn(
        "turn", F.explode(F.sequence(F.lit(1).cast("long"), whole + F.when(more > 0, 1).otherwise(0)))
    )
    text = F.when(F.col("turn") > F.col("whole"), first_words(F.col("doc.text"), more)).otherwise(F.col("doc.text"))
    return turns.withColumn("doc", F.col("doc").withField("text", text)).select("doc.*")


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all ``documents`` by source takes from each."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
