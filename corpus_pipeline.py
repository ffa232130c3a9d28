"""Prepare a corpus of documents for training, from raw rows to token shards.

``run(spark, folder)`` takes ``documents`` through the stages below. Each
stage's rows are written to the cluster's shared folder and read again by the
next one, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.llm import decontamination, mixing, quality, simhash, training_shards
from deskgrid.session import fresh_folder


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, does not reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in 3 bits at most."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages they share with ``benchmark``."""
    return _counted(decontamination.remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a part of one where it takes a part."""
    return _counted(mixing.mixed_documents(docs))


def write_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards of all documents in training order; returns the list of their records."""
    return training_shards.training_shards(docs)


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("training shards", write_training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return the last one's rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
