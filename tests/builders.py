"""Build small conformed table sets from rows written in a test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from deskgrid.sources.schemas import SCHEMAS, TABLE_NAMES
from deskgrid.sources.tables import Tables, conform, conform_text_only

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM[:SS]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Conformed tables; tables not named are empty."""
    raw = {name: frame(spark, name, rows.get(name, [])) for name in TABLE_NAMES}
    conformed = {name: conform(name, df) for name, df in raw.items()}
    return Tables(**conformed, stored_approvals=conform_text_only("booking_approvals", raw["booking_approvals"]))


def rows(df, order: list[str] | None = None) -> list[dict]:
    out = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[k] is None, r[k]) for k in order))
    return out
