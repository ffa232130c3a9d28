"""Dense ids follow the order exactly, with no gaps or repeats, even for skewed keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskgrid.operators.ids import dense_ids


def test_dense_ids_are_a_gapless_ordered_numbering(spark):
    # One hot key holds a third of the rows; ties are broken by the unique id.
    df = spark.range(0, 3000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 97).alias("k")
    )
    out = dense_ids(df, [F.col("k"), F.col("id")], start=5, name="n", ranges=6)
    got = [(r["k"], r["id"], r["n"]) for r in out.orderBy("n").collect()]
    assert [n for _, _, n in got] == list(range(5, 3005))
    assert [(k, i) for k, i, _ in got] == sorted((k, i) for k, i, _ in got)
