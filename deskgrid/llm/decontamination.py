"""Finding and removing passages of benchmark items in training documents.

Each task builds FM-indexes over its own documents and searches them for the
benchmark's phrases, so documents are never shuffled. The phrases are sent in
blocks of a bounded size; a benchmark of any length only adds blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from deskgrid.llm.fmindex import FMIndex
from deskgrid.llm.words import LOWER, LOWER_ALPHANUMERIC, chunks, split_words, utf8

WINDOW = 10
BLOCK_BYTES = 4 << 20
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass
class Phrases:
    """A block of benchmark windows: ``codes`` of their words and, for each, the items that hold it."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray
    lengths: np.ndarray
    items: list[list]


def build_phrases(items: list[tuple[object, bytes]], window: int) -> Phrases:
    vocabulary: dict[bytes, int] = {}
    holders = defaultdict(set)
    for item, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 2) for w in text.translate(LOWER_ALPHANUMERIC).split()]
        for i in range(max(len(words) - window + 1, min(len(words), 1))):
            holders[tuple(words[i : i + window])].add(item)
    codes = np.zeros((len(holders), window), np.int64)
    for row, phrase in zip(codes, holders, strict=True):
        row[window - len(phrase) :] = phrase
    return Phrases(vocabulary, codes, (codes > 0).sum(axis=1), [list(h) for h in holders.values()])


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW) -> list[Broadcast]:
    """The phrases of ``benchmark(item_id, text)``; the driver holds one block at a time."""
    context = benchmark.sparkSession.sparkContext
    blocks, items, size = [], [], 0
    for item, text in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        items.append((item, text.encode()))
        size += len(items[-1][1])
        if size >= BLOCK_BYTES:
            blocks.append(context.broadcast(build_phrases(items, window)))
            items, size = [], 0
    return [*blocks, context.broadcast(build_phrases(items, window))]


def find_phrases(words, ids: np.ndarray, distinct: list[bytes], phrases: Phrases) -> tuple[np.ndarray, ...]:
    """First word, end and phrase of each occurrence.

    Only runs of words that the phrases use, and long enough for the shortest
    one, enter the index; no occurrence lies outside them.
    """
    none = np.zeros(0, np.int64)
    if not len(phrases.codes) or not len(ids):
        return none, none, none
    codes = np.array([phrases.vocabulary.get(w[:-1], 0) for w in distinct])[ids]
    text_of = words.text_of
    symbols = np.zeros(len(codes) + len(words.first), np.int64)  # a gap after each text
    place = np.arange(len(codes)) + text_of
    symbols[place] = codes
    edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols > 0, [0]])))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= phrases.lengths.min()
    begin, size = begin[long], (end - begin)[long] + 1  # with one gap between runs
    if not len(begin):
        return none, none, none
    taken = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    index = FMIndex(np.maximum(symbols[taken], 1))
    low, high = index.search(phrases.codes)
    phrase = np.repeat(np.arange(len(low)), high - low)
    rows = np.arange(len(phrase)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
    at = taken[index.locate(rows)]
    word_at = np.zeros(len(symbols), np.int64)
    word_at[place] = np.arange(len(codes))
    first = word_at[at]
    return first, first + phrases.lengths[phrase], phrase


def scan(texts: list[bytes], blocks: list[Broadcast]) -> tuple[np.ndarray, list[list[dict]], list[list]]:
    """For each text: its number of words, the merged word spans to remove, and the items found."""
    words = split_words(texts, LOWER_ALPHANUMERIC)
    ids, distinct = words.encode()
    change = np.zeros(len(ids) + 1, np.int64)
    items = [set() for _ in texts]
    text_of = words.text_of
    for block in blocks:
        first, end, phrase = find_phrases(words, ids, distinct, block.value)
        np.add.at(change, first, 1)
        np.add.at(change, end, -1)
        for text, p in set(zip(text_of[first].tolist(), phrase.tolist(), strict=True)):
            items[text].update(block.value.items[p])
    spans: list[list[dict]] = [[] for _ in texts]
    hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
    if len(hit):
        breaks = np.flatnonzero((np.diff(hit) > 1) | (np.diff(text_of[hit]) > 0)) + 1
        begins, ends = hit[np.concatenate([[0], breaks])], hit[np.concatenate([breaks - 1, [len(hit) - 1]])] + 1
        for text, a, b in zip(text_of[begins].tolist(), begins.tolist(), ends.tolist(), strict=True):
            base = int(words.first[text])
            spans[text].append({"begin": a - base, "end": b - base})
    return np.diff(words.first), spans, [list(found) for found in items]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` for each row of ``docs(doc_id, text)``.

    Words are runs of letters and digits, ASCII capitals lowered. ``spans``
    lists the stretches of words (``end`` exclusive) covered by any ``window``
    consecutive words of a ``benchmark(item_id, text)`` item, or by a whole
    shorter item; ``items`` lists the ids found. Null and empty texts have no
    words, and items without words match nothing. Repeated rows count alone.
    """
    blocks = phrase_blocks(benchmark, window)
    item_type = benchmark.schema["item_id"].dataType
    schema = f"doc_id long, n_words long, spans array<struct<begin:long,end:long>>, items array<{item_type.simpleString()}>"

    span_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    items_type = pa.list_(to_arrow_type(item_type))

    def run(batches):
        for batch in chunks(batches):
            n_words, spans, items = scan(utf8(batch["text"]), blocks)
            columns = [batch["doc_id"], pa.array(n_words), pa.array(spans, span_type), pa.array(items, items_type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "spans", "items"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def cut(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the given stretches of words; white space and marks around them stay."""
    places = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    at, kept = 0, []
    for span in spans:
        kept.append(text[at : places[span["begin"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of ``text``; all rows and other columns stay.

    Passages are those of ``find_contamination``. A null text stays null.
    """
    blocks = phrase_blocks(benchmark, window)
    at = docs.columns.index("text")

    def run(batches):
        for batch in chunks(batches):
            texts = utf8(batch["text"])
            spans = scan(texts, blocks)[1]
            cleaned = [cut(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
            mask = np.array(batch["text"].is_null())
            yield batch.set_column(at, "text", pa.array(cleaned, pa.binary(), mask=mask).cast(batch["text"].type))

    return docs.mapInArrow(run, docs.schema)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of ``documents`` by ``benchmark``: counts of words, of hit words and of items, per document."""
    found = find_contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    item_texts = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_texts, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
