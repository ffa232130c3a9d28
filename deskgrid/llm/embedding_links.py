"""Near-equal embedding vectors by p-stable hashing and exact cosine checks.

Unit vectors are projected on random directions and the projections cut into
steps of equal width. Vectors close to each other fall into the same steps
often enough to meet in one of several tables; those that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.llm.components import components
from deskgrid.session import ensure_checkpoint_dir

COSINE = 0.98
# With steps 1 wide, vectors at cosine 0.98 share one with probability 0.84, and so one table of 24 with 0.99.
TABLES = 24
PROJECTIONS = 10
WIDTH = 1.0
# Vectors of a meeting place that are compared at once; a fuller place is split into pairs of blocks.
BLOCK = 1000


def unit_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def table_codes(rows: np.ndarray, seed: int) -> np.ndarray:
    """For each unit vector and table, a hash of the steps that its projections fall into."""
    rng = np.random.default_rng([seed, rows.shape[1]])
    directions = rng.standard_normal((rows.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((rows @ directions + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    factors = rng.integers(1, 2**62, PROJECTIONS) * 2 + 1
    return (steps.reshape(len(rows), TABLES, PROJECTIONS) * factors).sum(axis=2)


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting place, from batches ordered by ``place``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        place = batch["place"].to_numpy()
        if held and held[-1]["place"][-1].as_py() != place[0]:
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            held.append(batch.slice(a, b - a))
            if b < len(place):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def compare(table: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors that meet: id, linked vectors, and the smallest id reachable here.

    A pair that met in an earlier table, or in another pair of blocks, has been counted there.
    """
    table = table.combine_chunks()
    column = lambda name: table[name].chunk(0)
    ids, copies, block = (column(c).to_numpy() for c in ("id", "copies", "block"))
    rows = unit_rows(column("embedding"))
    codes = column("codes").flatten().to_numpy().reshape(len(ids), -1)
    a, b = np.nonzero(np.triu(rows @ rows.T >= cosine, 1))
    new = ~(codes[a, : column("table")[0].as_py()] == codes[b, : column("table")[0].as_py()]).any(axis=1)
    if not column("one_block")[0].as_py():
        new &= block[a] != block[b]
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            return ids, links.astype(np.int64), root


def embedding_links(vectors: DataFrame, cosine: float = COSINE, seed: int = 1, block: int = BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal, not null, and their
    cosine is at least ``cosine``. ``component_id`` is the smallest vec_id
    reachable by links, and ``kept`` marks that vector. Vectors that are
    null, empty or zero, or hold null or non-finite numbers, have no links.
    Equal vectors are compared as one and counted as many; repeated rows are
    equal vectors. Links found are exact, and about 1% of those right at
    the limit are missed.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    classes = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def encode(batches):
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                codes = table_codes(unit_rows(same["embedding"]), seed)
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(list(codes))], [*same.schema.names, "codes"])

    coded = classes.mapInArrow(encode, f"{classes.schema.simpleString()[7:-1]}, codes array<bigint>").checkpoint()
    met = coded.select("id", "label", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code"))
    place = ["label", "size", "table", "code"]
    shared = met.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    pairs = (
        met.join(shared, place)
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "id", "table", "block", (F.col("other") == F.col("block")).alias("one_block"),
            F.xxhash64(*place, F.least("block", "other"), F.greatest("block", "other")).alias("place"),
        )
    )

    def check(batches):
        for table in places(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in compare(table, cosine)], ["id", "links", "root"])

    found = (
        pairs.join(coded.select("id", "embedding", "codes", "copies"), "id")
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(check, "id long, links long, root long")
        .checkpoint()
    )
    groups = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(counted, "id", "left").join(groups, "id", "left")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long")
    component = F.coalesce("component", "id", "vec_id")
    return vectors.where(usable).join(known, ["label", "embedding"]).unionByName(
        vectors.where(~usable), allowMissingColumns=True
    ).select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal vectors of ``embeddings`` with the same label."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
