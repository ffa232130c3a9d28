"""Removing passages of words that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from deskgrid.llm.minimisers import CROWD, covered, grams, read_spans, repeated_spans, spans_of, with_spans
from deskgrid.llm.words import split_words

WINDOW = 35
GRAM = 3


def word_units(texts: list[bytes]) -> tuple:
    words = split_words(texts)
    ids, distinct = words.encode()
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[ids]
    cut = lambda begins, ends: [words.data[a:b] for a, b in zip(words.starts[begins].tolist(), (words.starts[ends] - 1).tolist(), strict=True)]
    return hashes, words.first, cut


def repeated_windows(strings: np.ndarray, texts: list[bytes], window: int) -> np.ndarray:
    """Spans of the windows found more than once among ``texts``, by sorting them.

    Windows are sorted by a hash of their words and neighbours with equal
    hashes compared word by word; should two differ, all are sorted by words.
    """
    of_text: dict[bytes, int] = {}
    number = np.array([of_text.setdefault(t, len(of_text)) for t in texts])
    times = np.bincount(number) + np.bincount(number, strings["again"]).astype(np.int64)
    words = split_words(list(of_text))
    ids = words.encode()[0]
    counts = np.diff(words.first) - window + 1
    begins = np.cumsum(counts) - counts
    start = np.repeat(words.first[:-1] - begins, counts) + np.arange(counts.sum())
    hashes = grams(ids.astype(np.uint64) + np.uint64(1), window)[start]
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=hashes[order[:1]] + np.uint64(1)) != 0
    same = np.flatnonzero(~new)
    if any((ids[start[order[same]] + i] != ids[start[order[same - 1]] + i]).any() for i in range(window)):
        columns = [ids[start + i] for i in range(window)]
        order = np.lexsort(columns)
        new = np.concatenate([[True], np.any([np.diff(c[order]) != 0 for c in columns], axis=0)])
    group = np.cumsum(new) - 1
    total = np.bincount(group, np.repeat(times, counts)[order])
    repeated = np.zeros(len(start), bool)
    repeated[order] = total[group] > 1
    return flagged_spans(strings, number, begins, counts, repeated, window)


def flagged_spans(strings, number, begins, counts, flagged, window) -> np.ndarray:
    """A span for each stretch of flagged windows of each string; string i is text ``number[i]``."""
    edges = np.diff(np.concatenate([[0], flagged, [0]]).astype(np.int8))
    n = counts[number]
    of = np.repeat(np.arange(len(strings)), n)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    at = begins[number][of] + inside
    opens = flagged[at] & ((inside == 0) | (edges[at] == 1))
    closes = flagged[at] & ((inside == n[of] - 1) | (edges[at + 1] == -1))
    pieces = strings[of[opens]].copy()
    pieces["start"] += inside[opens]
    pieces["windows"] = inside[closes] - inside[opens] + 1
    return spans_of(pieces, window)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``docs(doc_id, text)``.

    Every word covered by ``window`` consecutive words that also start
    anywhere else, in the same document or another, is removed; ``text`` is
    the others joined by a space. All windows are judged on the input. Null
    and empty texts have no words. Repeated rows repeat each other's words.
    Extra columns are ignored. Of the strings around one phrase, about
    ``crowd`` are compared in one task.
    """
    find = lambda rows: repeated_spans(
        rows, window, GRAM, word_units, lambda s, t: repeated_windows(s, t, window), keep_first=False, crowd=crowd
    )

    def run(batches):
        for doc_ids, originals, spans in read_spans(batches):
            words = split_words(originals)
            gone = covered(spans, words.first)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            texts = []
            for a, b, n in zip(words.first[:-1].tolist(), words.first[1:].tolist(), removed.tolist(), strict=True):
                text = words.joined(a, b)
                if n:
                    text = b" ".join(w for w, g in zip(text.split(), gone[a:b].tolist(), strict=True) if not g)
                texts.append(text)
            columns = [doc_ids, pa.array(np.diff(words.first)), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return with_spans(docs, find).mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without repeated passages of 35 words or more."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) as kept_sha256")
