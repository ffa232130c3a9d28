"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deskgrid.llm.components import components
from deskgrid.llm.rows import row_key, rows_with
from deskgrid.llm.words import LOWER, chunks, split_words, utf8
from deskgrid.session import ensure_checkpoint_dir

SEED = 42


def text_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its ``shingle``-word shingles, repeats included."""
    words = split_words(texts, LOWER)
    first, n = words.first[:-1], np.diff(words.first)
    shingles = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    of = np.repeat(np.arange(len(texts)), shingles)
    offsets = np.cumsum(shingles) - shingles
    begin = first[of] + np.arange(len(of)) - offsets[of]
    end = np.minimum(begin + shingle, words.first[1:][of])
    view = memoryview(words.data)
    spans = zip(words.starts[begin].tolist(), (words.starts[end] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(view[a:b], SEED) for a, b in spans), np.uint64, len(of))
    out = np.zeros(len(texts), np.uint64)
    full = shingles > 0
    if full.any():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(ones * 2 > shingles[full, None], axis=1).view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, row: Column | None = None) -> DataFrame:
    """``(doc_id, fingerprint long)``; a text without words (null, empty, white space) has fingerprint zero.

    With ``row``, that column comes along.
    """

    def run(batches):
        for batch in chunks(batches):
            values = text_fingerprints(utf8(batch["text"]), shingle).view(np.int64)
            given = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*given.columns, pa.array(values)], [*given.schema.names, "fingerprint"])

    given = docs.select(F.col("doc_id").cast("long"), *([] if row is None else [row.alias("row")]), F.col("text").cast("string"))
    schema = ", ".join(f"{name} {kind}" for name, kind in given.drop("text").dtypes)
    return given.mapInArrow(run, f"{schema}, fingerprint long")


def block_masks(blocks: int, distance: int) -> list[int]:
    """For each choice of ``blocks - distance`` blocks of the 64 bits, their mask.

    Fingerprints that differ in at most ``distance`` bits agree in one choice at least.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [_signed(sum(chosen)) for chosen in itertools.combinations(parts, blocks - distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(most: int) -> list[int]:
    """Every 64-bit value with at most ``most`` bits set."""
    bits = [1 << i for i in range(64)]
    return [_signed(sum(chosen)) for n in range(most + 1) for chosen in itertools.combinations(bits, n)]


def _longs(values: list[int]) -> Column:
    """One constant array (a literal for each value would make a very large expression)."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def close_links(classes: DataFrame, distance: int = 3, blocks: int = 6, crowd: int = 1000) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``classes(id, fingerprint)`` within ``distance`` bits.

    ``fingerprint`` must be distinct. Close fingerprints share a block choice
    (``block_masks``), so the join on it finds all; a Hamming check follows.
    More ``blocks`` give longer join keys: fewer chance meetings, more rows.

    A key shared by over ``crowd`` fingerprints would give too many pairs.
    Its members are linked through midpoints instead: a value z within one
    bit of y and within ``distance - 1`` bits of x puts x within ``distance``
    of y, and for any close pair such a z exists. So all that surround z are
    linked to one y next to it, in rows proportional to the members.
    """
    keys = classes.select(
        "id", "fingerprint", F.posexplode(_longs(block_masks(blocks, distance))).alias("choice", "mask")
    ).select("id", "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    crowded = keys.groupBy("choice", "key").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    sparse = keys.join(crowded, ["choice", "key"], "left_anti")
    a, b = sparse.alias("a"), sparse.alias("b")
    pairs = a.join(
        b,
        (F.col("a.choice") == F.col("b.choice"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.id") > F.col("b.id"))
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    members = keys.join(crowded, ["choice", "key"], "left_semi").select("id", "fingerprint").distinct()

    def around(most: int) -> DataFrame:
        return members.select("id", "fingerprint", F.explode(_longs(_flips(most))).alias("flip")).select(
            "id", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")
        )

    beside = around(1).groupBy("midpoint").agg(F.min("id").alias("b"))
    through = around(distance - 1).join(beside, "midpoint").select(F.col("id").alias("a"), "b")
    return pairs.unionByName(through.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, blocks: int = 6, crowd: int = 1000) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest doc_id reachable by links, a
    document without links has its own. Equal fingerprints form one class
    first, so copies cost one row each however many there are. Rows with a
    null doc_id are kept with a null component_id; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    classes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    found = components(close_links(classes, distance, blocks, crowd))
    labels = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3, **options) -> DataFrame:
    """``docs`` without near duplicates: one row of each group of linked texts stays, with all its columns.

    It is the row with the smallest doc_id; a null doc_id comes last, and of
    rows with equal ids and different texts, any fixed one. Rows equal in
    doc_id and text count as one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, F.struct(*row_key("text"))).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("row").alias("row"))
    links = close_links(classes.select(F.col("fingerprint").alias("id"), "fingerprint"), distance, **options)
    linked = components(links).withColumnRenamed("id", "fingerprint")
    groups = classes.join(linked, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
    return rows_with(docs, groups.agg(F.min("row").alias("row")).select("row.*"), "text").select("doc.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: doc_id, fingerprint as 16 hex digits, component_id."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
