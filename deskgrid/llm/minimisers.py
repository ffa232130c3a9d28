"""Meeting of equal windows of many texts in one task, without sending every window.

A window is a fixed number of consecutive units (words or bytes). Each is
represented by its minimiser: the run of ``gram`` units in it with the
smallest hash. Consecutive windows with the same minimiser travel as one
string, to the bucket of the minimiser's hash, so equal windows always meet.
Strings repeated within a chunk of documents travel once.

A short phrase with ever different text around it gives one minimiser very
many different strings. Such crowds are counted first and their strings cut
into shorter ones, which go by more of the units that their windows share,
and at last by the whole window. So no task needs to hold a crowd.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskgrid.llm.words import CHUNK_BYTES, chunks, utf8

# A string of windows: its document, first unit, windows, bytes, key, and whether it repeats elsewhere.
STRING = np.dtype([
    ("doc_id", "<i8"), ("text_key", "<i4"), ("start", "<i8"), ("windows", "<i4"), ("size", "<i4"), ("value", "<u4"), ("again", "?"),
])
SPAN = np.dtype([("doc_id", "<i8"), ("text_key", "<i4"), ("begin", "<i8"), ("end", "<i8")])
GROUP_BYTES = 1 << 20
# Different strings that one task may match at once, and how many of them are counted in a sample.
CROWD = 4096
SAMPLE = 64
# Text for each bucket, on average, in large inputs.
BUCKET_BYTES = 32 << 20


def scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each unit, a hash of it and the ``size - 1`` units after it."""
    n = max(len(hashes) - size + 1, 0)
    out, done, power, width, factor = np.zeros(n, np.uint64), 0, hashes, 1, 0x9E3779B97F4A7C15
    while done < size:  # ``power`` hashes ``width`` units; take those that add up to ``size``
        if size & width:
            out = out * np.uint64(factor) + power[done : done + n]
            done += width
        power = power[:-width] * np.uint64(factor) + power[width:]
        width, factor = 2 * width, factor * factor % 2**64
    return scrambled(out)


@dataclass
class Windows:
    """All windows ``at`` that lie within one text, by first unit.

    ``place`` is the first unit of the minimiser of the window at each unit, ``sums`` are running
    sums of the runs' hashes, and ``runs`` is the number of runs in a window.
    """

    at: np.ndarray
    place: np.ndarray
    sums: np.ndarray
    runs: int

    @property
    def widths(self) -> list[int]:
        """The most windows in a string, from all that share a minimiser to single ones."""
        return sorted({self.runs, (self.runs + 1) // 2, 1}, reverse=True)

    def strings(self, at: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """First unit, number of windows, key and content hash of strings of up to ``width`` of the windows ``at``.

        The key is a hash of units that all windows of the string share. They
        are chosen by the minimiser's place in the window, so equal windows
        have equal keys.
        """
        place = self.place[at]
        core = place - (place - at) // width * width
        first = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(core, prepend=-1) != 0))
        start, core, windows = at[first], core[first], np.diff(np.append(first, len(at)))
        key = self.sums[core + self.runs - width + 1] - self.sums[core]
        content = self.sums[start + windows + self.runs - 1] - self.sums[start]
        return start, windows, scrambled(key), scrambled(content)


def windows_of(hashes: np.ndarray, first: np.ndarray, window: int, gram: int) -> Windows:
    """The windows of texts that begin at the units ``first``, which ends with the number of units."""
    gram = min(gram, window)
    values = grams(hashes, gram)
    # The hash's upper half, then the place: the smallest is the leftmost of the smallest.
    low = values & np.uint64(0xFFFFFFFF00000000) | np.arange(len(values), dtype=np.uint64)
    width, runs = 1, window - gram + 1
    while width < runs:
        step = min(width, runs - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text_of = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    at = np.flatnonzero(text_of[: max(len(hashes) - window + 1, 0)] == text_of[window - 1 :])
    return Windows(at, place, np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)]), runs)


def strings_of(windows: Windows, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """First unit, number of windows and key of strings that hold each window once; no key is ``crowded``, unless of single windows."""
    at, found = windows.at, []
    for width in windows.widths:
        start, count, key, _ = windows.strings(at, width)
        split = np.isin(key, crowded) & (width > 1)
        found.append((start[~split], count[~split], key[~split]))
        at = at[np.repeat(split, count)]
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def packed(strings: np.ndarray, texts: list[bytes]) -> bytes:
    """Field by field, which compresses better than string by string."""
    fields = [np.ascontiguousarray(strings[name]).tobytes() for name in STRING.names]
    return zstandard.compress(b"".join([len(strings).to_bytes(8, "little"), *fields, *texts]), 6)


def unpacked(data: bytes) -> tuple[np.ndarray, memoryview]:
    raw = memoryview(zstandard.decompress(data))
    strings, at = np.zeros(int.from_bytes(raw[:8], "little"), STRING), 8
    for name in STRING.names:
        strings[name] = np.frombuffer(raw, STRING[name], len(strings), at)
        at += strings[name].nbytes
    return strings, raw[at:]


def send(strings: np.ndarray, texts: list[bytes], bucket: np.ndarray, window: int, keep_first: bool) -> Iterator[tuple[int, bytes, bytes]]:
    """``(bucket, packed strings, known spans)`` of one chunk.

    All but the first of equal strings are known to be repeated; so is the
    first unless ``keep_first``. Known spans go to any bucket.
    """
    order = np.lexsort((strings["start"], strings["doc_id"]))
    earliest: dict[bytes, int] = {}
    repeated = np.zeros(len(strings), bool)
    for i in order.tolist():
        first = earliest.setdefault(texts[i], i)
        if first != i:
            strings["again"][first] = True
            same = keep_first and strings["doc_id"][first] == strings["doc_id"][i] and strings["start"][first] == strings["start"][i]
            repeated[i] = not same
    known = repeated if keep_first else repeated | strings["again"]
    yield int(strings["doc_id"].sum() % 2**31), None, spans_of(strings[known], window).tobytes()
    chosen = np.fromiter(earliest.values(), np.int64, len(earliest))
    target = bucket[chosen]
    by_bucket = np.argsort(target, kind="stable")
    edges = np.flatnonzero(np.diff(target[by_bucket], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        rows = chosen[by_bucket[a:b]]
        yield int(target[by_bucket[a]]), packed(strings[rows], [texts[i] for i in rows.tolist()]), None


def spans_of(strings: np.ndarray, window: int) -> np.ndarray:
    """The units that all windows of each string cover."""
    out = np.zeros(len(strings), SPAN)
    out["doc_id"], out["text_key"], out["begin"] = strings["doc_id"], strings["text_key"], strings["start"]
    out["end"] = strings["start"] + strings["windows"] + window - 1
    return out


def groups(blobs: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The bucket's strings whose key occurs more than once, those with the same one together."""
    parts = [unpacked(blob) for blob in blobs]
    if not parts:
        return
    strings = np.concatenate([s for s, _ in parts])
    part = np.repeat(np.arange(len(parts)), [len(s) for s, _ in parts])
    end = np.concatenate([np.cumsum(s["size"], dtype=np.int64) for s, _ in parts])
    _, inverse, counts = np.unique(strings["value"], return_inverse=True, return_counts=True)
    met = np.flatnonzero(counts[inverse] > 1)
    met = met[np.argsort(strings["value"][met], kind="stable")]
    sizes = np.cumsum(strings["size"][met], dtype=np.int64)
    breaks = np.flatnonzero(np.diff(strings["value"][met])) + 1
    begin = 0
    for stop in [*breaks.tolist(), len(met)]:
        if stop > begin and (stop == len(met) or sizes[stop - 1] - (sizes[begin - 1] if begin else 0) >= GROUP_BYTES):
            rows = met[begin:stop]
            yield strings[rows], [bytes(parts[part[i]][1][end[i] - strings["size"][i] : end[i]]) for i in rows.tolist()]
            begin = stop


def crowds(docs: DataFrame, window: int, gram: int, units: Callable, crowd: int) -> tuple[np.ndarray, int]:
    """Keys shared by more than about ``crowd`` different strings, and the bytes of all texts.

    Strings are sampled by their content, so copies count once.
    """
    rate = max(crowd // SAMPLE, 1)

    def sample(batches):
        for batch in chunks(batches):
            texts = utf8(batch["text"])
            hashes, first, _ = units(texts)
            windows = windows_of(hashes, first, window, gram)
            for width in windows.widths[:-1]:
                _, _, key, content = windows.strings(windows.at, width)
                chosen = content % np.uint64(rate) == 0
                columns = [pa.array(key[chosen].view(np.int64)), pa.array(content[chosen].view(np.int64)), pa.nulls(int(chosen.sum()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "content", "size"])
            total = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([sum(map(len, texts))], pa.int64())]
            yield pa.RecordBatch.from_arrays(total, ["key", "content", "size"])

    different = docs.select("text").mapInArrow(sample, "key long, content long, size long").groupBy("key", "content").agg(F.sum("size").alias("size"))
    counted = different.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    rows = counted.where((F.col("n") > crowd / rate) | F.col("key").isNull()).collect()
    keys = np.array([r.key for r in rows if r.key is not None], np.int64).view(np.uint64)
    return keys, sum(r.size for r in rows if r.key is None)


def repeated_spans(
    docs: DataFrame,
    window: int,
    gram: int,
    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, Callable]],
    match: Callable[[np.ndarray, list[bytes]], np.ndarray],
    keep_first: bool,
    crowd: int = CROWD,
) -> DataFrame:
    """``(doc_id, text_key, spans)`` of the repeated windows of ``docs(doc_id, text_key, text)``.

    ``units(texts)`` gives the units of a chunk: a hash of each, the first of
    each text (and their number), and a function that returns the bytes from
    some units to others. ``match`` gets strings that share keys and returns
    the spans of their repeated windows. Counting the crowds reads ``docs``
    once at the call.
    """
    crowded, size = crowds(docs, window, gram, units, crowd)
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))

    def spread(batches):
        for batch in chunks(batches):
            hashes, first, cut = units(utf8(batch["text"]))
            start, windows, value = strings_of(windows_of(hashes, first, window, gram), crowded)
            text = np.searchsorted(first, start, side="right") - 1
            texts = cut(start, start + windows + window - 1)
            strings = np.zeros(len(text), STRING)
            strings["doc_id"], strings["text_key"] = (batch[c].to_numpy()[text] for c in ("doc_id", "text_key"))
            strings["start"], strings["windows"], strings["value"] = start - first[text], windows, value & np.uint64(0xFFFFFFFF)
            strings["size"] = [len(t) for t in texts]
            bucket = ((value >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            rows = list(zip(*send(strings, texts, bucket, window, keep_first), strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), *(pa.array(r, pa.binary()) for r in rows[1:])], ["bucket", "strings", "known"])

    def meet(batches):
        blobs = []
        for batch in batches:
            blobs += [blob for blob in batch["strings"].to_pylist() if blob is not None]
            yield from as_rows(np.frombuffer(b"".join(k for k in batch["known"].to_pylist() if k), SPAN))
        for strings, texts in groups(blobs):
            yield from as_rows(match(strings, texts))

    def as_rows(spans: np.ndarray):
        if len(spans):
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(spans[c])) for c in SPAN.names], list(SPAN.names))

    sent = docs.mapInArrow(spread, "bucket int, strings binary, known binary").repartitionById(buckets, "bucket")
    found = sent.mapInArrow(meet, "doc_id long, text_key int, begin long, end long")
    return found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def with_spans(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(doc_id, text, spans)`` for ``docs(doc_id, text)``: the spans that ``find`` gives, null where there are none.

    Rows that share a doc_id are told apart by their text. Texts are
    compressed for the way; ``read_spans`` opens them.
    """

    def compress(batches):
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in chunks(batches):
            texts = pa.array([compressor.compress(text) for text in utf8(batch["text"])], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
        F.hash("text").alias("text_key"),
        F.col("text").cast("string"),
        F.col("doc_id").cast("long").alias("own_id"),
    )
    small = keyed.mapInArrow(compress, "doc_id long, text_key int, text binary, own_id long")
    return small.join(find(keyed.drop("own_id")), ["doc_id", "text_key"], "left").select(F.col("own_id").alias("doc_id"), "text", "spans")


def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes], pa.Array]]:
    """Document ids, texts and spans from batches of ``with_spans``."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in chunks(batches, size=CHUNK_BYTES // 2):
        yield batch["doc_id"], [decompressor.decompress(text) for text in batch["text"].to_pylist()], batch["spans"]


def covered(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """For each unit of the texts that begin at ``first``, whether a span of its text covers it."""
    filled = spans.flatten()
    of = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    change = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(change, first[of] + filled.field("begin").to_numpy(), 1)
    np.add.at(change, first[of] + filled.field("end").to_numpy(), -1)
    return np.cumsum(change)[:-1] > 0
