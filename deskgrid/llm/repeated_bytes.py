"""Removing long byte strings that occur earlier in a corpus."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskgrid.llm.minimisers import CROWD, covered, read_spans, repeated_spans, spans_of, with_spans
from deskgrid.llm.repeated_passages import flagged_spans
from deskgrid.llm.suffix_levels import Collision, SuffixLevels

WINDOW = 100
GRAM = 12
BATCH = 1 << 16


def byte_units(texts: list[bytes]) -> tuple:
    data = b"".join(texts)
    first = np.cumsum([0] + [len(t) for t in texts])
    cut = lambda begins, ends: [data[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
    return np.frombuffer(data, np.uint8).astype(np.uint64), first, cut


def known_windows(texts: list[bytes], counts: np.ndarray, levels: SuffixLevels) -> np.ndarray:
    """For each window of ``texts``, which have ``counts`` of them, whether an earlier one equals it."""
    total, known, begin = np.cumsum(counts), [], 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + BATCH)))
        n, size = counts[begin:end], np.array([len(t) for t in texts[begin:end]])
        places = np.repeat(np.cumsum(size) - size - np.cumsum(n) + n, n) + np.arange(n.sum())
        known.append(levels.add(np.frombuffer(b"".join(texts[begin:end]), np.uint8), places))
        begin = end
    return np.concatenate(known)


def repeated_earlier(strings: np.ndarray, texts: list[bytes], window: int) -> np.ndarray:
    """Spans of the windows that an earlier one equals.

    Of equal strings only the earliest enters the suffix levels; all windows
    of the others are repeated.
    """
    order = np.lexsort((strings["start"], strings["doc_id"]))
    strings, texts = strings[order], [texts[i] for i in order.tolist()]
    first_of: dict[bytes, int] = {}
    first = np.array([first_of.setdefault(t, i) for i, t in enumerate(texts)])
    own = np.fromiter(first_of.values(), np.int64, len(first_of))
    copies = strings[first != np.arange(len(texts))]
    earliest = strings[first[first != np.arange(len(texts))]]
    copies = copies[(copies["doc_id"] != earliest["doc_id"]) | (copies["start"] != earliest["start"])]

    counts = strings["windows"][own].astype(np.int64)
    total = np.cumsum(counts)
    for seed in itertools.count():
        try:
            known = known_windows([texts[i] for i in own.tolist()], counts, SuffixLevels(window, seed))
            break
        except Collision:
            continue
    found = flagged_spans(strings[own], np.arange(len(own)), total - counts, counts, known, window)
    return np.concatenate([found, spans_of(copies, window)])


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes. Every byte is removed that a string of ``window``
    bytes covers which also starts earlier: in a document of smaller id, or
    before in the same one; overlaps count. ``kept`` is the bytes left and
    ``n_spans`` the number of stretches removed. All is judged on the input.
    Null is empty, a null doc_id is -1 for the order. Rows that repeat a
    doc_id and its text are one document; extra columns are ignored. Of the
    strings around one phrase, about ``crowd`` are compared in one task.
    """
    find = lambda rows: repeated_spans(
        rows, window, GRAM, byte_units, lambda s, t: repeated_earlier(s, t, window), keep_first=True, crowd=crowd
    )

    def run(batches):
        for doc_ids, texts, spans in read_spans(batches):
            first = np.cumsum([0] + [len(t) for t in texts])
            gone = covered(spans, first)
            data = np.frombuffer(b"".join(texts), np.uint8)
            removed, runs, kept = [], [], []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                own = gone[a:b]
                removed.append(int(own.sum()))
                runs.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
                kept.append(data[a:b][~own].tobytes())
            columns = [doc_ids, pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(docs, find).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without strings of 100 bytes that occur earlier."""
    left = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
