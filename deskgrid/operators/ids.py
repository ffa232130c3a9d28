"""Dense, ordered surrogate keys without a single-partition window.

``dense_ids`` numbers rows ``start, start+1, ...`` in a total order. Rows are
range-partitioned on the order (Spark samples the keys to balance the
ranges) and numbered with ``row_number`` inside each range only. That
numbered copy is checkpointed to the shared checkpoint folder, so the
per-range counts and the final ids come from the very same rows: a range
exchange evaluated twice could sample different bounds, and a lost
executor could otherwise recompute a range differently. A prefix sum over
the per-range counts (one row per range, tiny, broadcast) gives each range
its offset. No task ever holds more than one range.

Pass a narrow frame (keys and order columns) and join wide columns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskgrid.session import ensure_checkpoint_dir


def dense_ids(
    df: DataFrame,
    order: list[Column],
    start: int = 1,
    name: str = "new_id",
    ranges: int | None = None,
) -> DataFrame:
    """``df`` with a column ``name`` numbering its rows densely in ``order``.

    ``order`` must be a total order (end it with a unique key). ``start`` is
    the first id. ``ranges`` is the number of range partitions (default:
    the session's shuffle partitions).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    within = Window.partitionBy("_range").orderBy(*order)
    numbered = (
        df.repartitionByRange(n, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_rn", F.row_number().over(within))
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.lit(int(start)) + F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_range", "_rn", "_offset")
    )


def next_id(existing: DataFrame, key: str) -> int:
    """One above the largest ``key`` of ``existing`` (1 when it is empty).

    A single scalar aggregate; only that number reaches the driver.
    """
    top = existing.agg(F.max(key).alias("top")).first()["top"]
    return 1 if top is None else int(top) + 1


def dense_ids_after(df: DataFrame, order: list[Column], existing: DataFrame, key: str, name: str) -> DataFrame:
    """Dense ids in ``order`` starting one above the largest ``key`` of ``existing``."""
    return dense_ids(df, order, start=next_id(existing, key), name=name)
