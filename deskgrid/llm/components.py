"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskgrid.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; component is the smallest id reachable.

    Each round points every id's larger neighbours, then its smaller ones,
    at the smallest id it knows of, until all links lead straight to their
    component's smallest id. The number of rounds grows with the logarithm
    of a component's size. Every round is checkpointed, so lineage stays
    short and a lost executor costs one round at most. Ids without links
    are absent.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    known = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(smallest, "a")
        links = (
            joined.select("a", F.col("m").alias("b"))
            .unionByName(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = _digest(links)
        if now == known:
            break
        known = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """A count and a checksum of the rows; equal for equal tables."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
