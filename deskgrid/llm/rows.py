"""Telling the rows of a table of documents apart, where ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["row_id", "row_hash"]
# Stands for a missing doc_id, which so comes after all others.
NO_ID = (1 << 63) - 1


def row_key(*columns: str) -> list[Column]:
    """``KEY`` of a row: its doc_id and a hash of ``columns``."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("row_id"), F.xxhash64(*columns).alias("row_hash")]


def rows_with(docs: DataFrame, chosen: DataFrame, *columns: str) -> DataFrame:
    """The rows whose key is in ``chosen``, once each, as struct ``doc`` beside the columns of ``chosen``."""
    keyed = docs.select(F.struct("*").alias("doc"), *row_key(*columns))
    return keyed.join(chosen, KEY).dropDuplicates(KEY)
