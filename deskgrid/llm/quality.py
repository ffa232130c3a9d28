"""A document quality score from a regularised quadratic discriminant.

Each class of labelled documents gets the mean and covariance of its text
statistics. A document's score compares its log density under the two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.llm.rows import KEY, NO_ID, row_key
from deskgrid.llm.statistics import NAMES, text_statistics
from deskgrid.llm.words import chunks, utf8
from deskgrid.session import ensure_checkpoint_dir

# Chosen on a validation part of the documents that are learnt from.
SHRINKAGE = 0.003


@dataclass
class Discriminant:
    """For class 0 and 1: the mean and the inverse Cholesky factor of the covariance."""

    means: np.ndarray
    whitening: np.ndarray
    scale: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 where both classes are equally dense.

        The difference in log density is averaged over the statistics, so
        that scores spread out rather than crowd at 0 and 1.
        """
        density = []
        for mean, white in zip(self.means, self.whitening, strict=True):
            distance = (((rows / self.scale - mean) @ white.T) ** 2).sum(axis=1)
            density.append(np.log(np.abs(np.diag(white))).sum() - distance / 2)
        gap = (density[1] - density[0]) / rows.shape[1]
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def discriminant(moments: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """The classifier from each class's sum of ``[1, x]`` outer products; None unless both classes have rows.

    A class covariance moves by ``shrinkage`` towards an even spread of its
    mean variance, and so can always be inverted.
    """
    if min(moments[0][0, 0], moments[1][0, 0]) < 1:
        return None
    total = moments[0] + moments[1]
    spread = np.diag(total)[1:] / total[0, 0] - (total[0, 1:] / total[0, 0]) ** 2
    scale = np.sqrt(np.maximum(spread, 1e-6))
    means, whitening = [], []
    for label in (0, 1):
        m = moments[label] / moments[label][0, 0]
        mean = m[0, 1:] / scale
        covariance = m[1:, 1:] / np.outer(scale, scale) - np.outer(mean, mean)
        even = max(np.trace(covariance) / len(mean), 1e-3) * np.eye(len(mean))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * even)
        means.append(mean)
        whitening.append(np.linalg.inv(factor))
    return Discriminant(np.array(means), np.array(whitening), scale)


def statistics_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, row_hash, statistics array<double>)`` of every whole text."""

    def run(batches):
        for batch in chunks(batches):
            rows = text_statistics(utf8(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_hash"], pa.array(list(rows))], ["doc_id", "row_hash", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), row_key("text")[1], F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, row_hash long, statistics array<double>"
    )


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """The classifier learnt from all rows of ``labelled(statistics, label)``.

    Tasks make one sum per class and Spark adds these up, so the driver gets
    a few hundred numbers however many rows there are.
    """
    width = len(NAMES) + 1

    def run(batches):
        sums = {0: np.zeros((width, width)), 1: np.zeros((width, width))}
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy().reshape(-1, width - 1)
            rows = np.column_stack([np.ones(len(rows)), rows])
            labels = batch["label"].to_numpy()
            for label, total in sums.items():
                total += rows[labels == label].T @ rows[labels == label]
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array([s.ravel() for s in sums.values()])], ["label", "sums"])

    known = labelled.where("label in (0, 1) and statistics is not null").select("statistics", F.col("label").cast("long"))
    parts = known.mapInArrow(run, "label long, sums array<double>").select("label", F.posexplode("sums").alias("place", "part"))
    moments = {0: np.zeros((width, width)), 1: np.zeros((width, width))}
    for label, place, total in parts.groupBy("label", "place").agg(F.sum("part")).collect():
        moments[label].flat[place] = total
    return discriminant(moments, shrinkage)


def held_out() -> Column:
    """True for the third of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def to_learn(labels: DataFrame) -> DataFrame:
    """``(doc_id, label)`` of ``labels(doc_id, quality)``, without the held-out third."""
    return labels.select(F.col("doc_id").cast("long"), F.col("quality").alias("label")).where(~held_out())


def quality_scores(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    Learns ``labels(doc_id, quality)`` outside the held-out third; null
    labels and those of unknown documents are skipped. ``score`` is higher
    for texts more like quality 1; null and empty texts are scored as texts
    without words. If the labels to learn from lack a class, every score is
    0.5. Only the text is scored, so repeated texts get equal scores.
    """
    return scored_rows(docs, labels, shrinkage).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def scored_rows(docs: DataFrame, labels: DataFrame, shrinkage: float) -> DataFrame:
    """``(doc_id, row_hash, score)`` of every row, by a classifier learnt from ``labels``."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = statistics_of(docs).checkpoint()
    model = fit(known.join(to_learn(labels), "doc_id"), shrinkage)

    def run(batches):
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy().reshape(-1, len(NAMES))
            scores = model.scores(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_hash"], pa.array(scores)], ["doc_id", "row_hash", "score"])

    return known.mapInArrow(run, "doc_id long, row_hash long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """``docs`` without the rows predicted to be of quality 0, with all their columns.

    The classifier is that of ``quality_scores``. Each row is judged by its
    own text: rows without an id, or with that of another text, are kept or
    go like any others.
    """
    rejected = scored_rows(docs, labels, shrinkage).where("score < 0.5").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("row_id"), "row_hash")
    keyed = docs.select(F.struct("*").alias("doc"), *row_key("text"))
    return keyed.join(rejected, KEY, "left_anti").select("doc.*")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``documents``, as ``labels.quality`` marks it."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
