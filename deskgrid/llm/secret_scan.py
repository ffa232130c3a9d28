"""Secrets in every version of every file, each content scanned once per set of rules.

The ledger holds a row for each content (by SHA-256) and version of the
rules that has been scanned. A run scans only what the ledger lacks and
joins the findings back to all places where the content occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "1"
# Kind of secret, pattern, and the group that must have so many characters. Long runs of hex digits
# are matched as such, which finds the same ones as matching all runs and dropping the short.
RULES = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

LEDGER = "blob string, rules string, spans array<struct<start:int,rule:int,kind:string,end:int>>"


def scan(blobs: DataFrame) -> DataFrame:
    """A ledger row for each of ``blobs(blob, text)``, with the spans of its secrets in code points."""
    rules = []
    for number, (kind, pattern, group, least) in enumerate(RULES):
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
        # The text between matches; with the matches' lengths it gives their places.
        gaps = F.transform(F.split("text", pattern, -1), lambda gap: F.length(gap))
        hits = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
        rules.append(F.struct(
            F.lit(number).alias("rule"), F.lit(kind).alias("kind"), F.lit(least).alias("least"),
            F.when(F.col("text").rlike(pattern), hits).alias("hits"),
        ))
    by_rule = blobs.select("blob", F.inline(F.array(*rules)))
    hits = by_rule.select("blob", "rule", "kind", "least", F.posexplode_outer("hits").alias("i", "hit"))
    until = Window.partitionBy("blob", "rule").orderBy("i")
    end = F.sum(F.col("hit.gap") + F.length("hit.match")).over(until).cast("int")
    span = F.struct((F.col("end") - F.length("hit.match")).alias("start"), "rule", "kind", "end")
    found = F.collect_list(F.when(F.length("hit.value") >= F.col("least"), span))
    return hits.withColumn("end", end).groupBy("blob").agg(F.lit(VERSION).alias("rules"), F.sort_array(found).alias("spans"))


def with_blob(versions: DataFrame) -> DataFrame:
    """``versions`` with ``blob``, the address of its text; null is empty."""
    return versions.withColumn("blob", F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def extend_ledger(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The rows to add to ``ledger`` so that it covers all ``versions(text)`` under the present rules."""
    versions = with_blob(versions).select("blob", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if ledger is not None:
        versions = versions.join(ledger.where(F.col("rules") == VERSION), "blob", "left_anti")
    # Rules read the text that this picks for each blob, so Spark can't run them on known or repeated contents.
    return scan(versions.groupBy("blob").agg(F.first("text").alias("text")))


def find_secrets(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``versions`` with the ``spans`` that the ledger has for their text under the present rules.

    Every row and column stays; repeated texts share their ledger row.
    ``spans`` is null for a text that the ledger does not cover.
    """
    known = ledger.where(F.col("rules") == VERSION).select("blob", "spans")
    return with_blob(versions.drop("spans", "blob")).join(known, "blob", "left").drop("blob")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``, from an empty ledger: counts by kind and a digest of their places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, extend_ledger(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(kind) for kind, *_ in RULES], F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))
