"""Rules that tell usable text from junk: word and line counts, and how well the text compresses.

Repetitive text compresses far better than prose, and random characters far
worse. Short texts compress less than long ones, so each length has limits
of its own. Both the whole text and its fixed chunks are measured: a chunk
shows junk that a long document would hide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskgrid.llm.words import Words, chunks, split_words, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
# A text fails if over this share of its words stands in repeated windows of three.
MAX_REPEATED = 0.5
LEVEL = 3
CHUNK = 4096
# (bytes from, least ratio, greatest ratio) of compressed to plain size. Prose is well inside: about 0.6 at
# 500 bytes and 0.4 at 16,000, while base64 data stays near 0.76. Frame headers blur the ratio of very short texts, which pass.
BANDS = ((0, 0.0, np.inf), (256, 0.3, 0.85), (1024, 0.25, 0.75), (4096, 0.2, 0.7), (16384, 0.15, 0.7), (131072, 0.1, 0.7))

COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, odd_chunk_share double"
)


def repeated_words(words: Words) -> np.ndarray:
    """For each text, the words inside windows of three that occur more than once in it."""
    ids, of = words.encode()[0].astype(np.int64), words.text_of
    at = np.flatnonzero(of[:-2] == of[2:])
    window = of[at]
    counts = np.zeros(0, np.int64)
    for place in range(3):
        _, window, counts = np.unique(window << 32 | ids[at + place], return_inverse=True, return_counts=True)
    covered = np.zeros(len(ids), bool)
    for place in range(3):
        covered[at[counts[window] > 1] + place] = True
    return np.bincount(of[covered], minlength=len(words.first) - 1)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def outside(sizes: np.ndarray, ratios: np.ndarray, bands=BANDS) -> np.ndarray:
    """Whether each ratio breaks the limits for its size."""
    begin, least, most = np.array(bands).T
    band = np.searchsorted(begin, sizes, side="right") - 1
    return (ratios < least[band]) | (ratios > most[band])


def compression(text: bytes, compressor: zstandard.ZstdCompressor, chunk: int = CHUNK) -> tuple[float, float, bool]:
    """The ratio of the whole text, the share of it in chunks outside their limits, and whether it is to be kept.

    A text is rejected if its own ratio breaks its limits, or those of
    chunks with more than half of it do.
    """
    if not text:
        return 1.0, 0.0, True
    view = memoryview(text)
    parts = [view[at : at + chunk] for at in range(0, len(text), chunk)]
    sizes = np.array([len(text), *map(len, parts)])
    packed = np.array([len(compressor.compress(part)) for part in (text, *parts)])
    odd = outside(sizes, packed / sizes)
    share = float(sizes[1:][odd[1:]].sum() / len(text))
    return float(packed[0] / len(text)), share, not odd[0] and share <= 0.5


def judge_texts(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED) -> DataFrame:
    """Counts and a verdict for every row of ``docs(doc_id, text)``.

    ``base_failed`` texts have too few words or too many in repeated
    windows; ``kept`` texts pass that and the compression limits. Null texts
    count as empty and fail. Rows are judged one by one, so repeated rows,
    and rows without doc_id, give a row each. Extra columns are ignored. A
    worker holds about ten times the size of the longest text.
    """

    def run(batches):
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in chunks(batches):
            texts = utf8(batch["text"])
            words = split_words(texts)
            n_words = np.diff(words.first)
            # Bytes that begin a character, and the symbols, up to each word's begin.
            data = np.frombuffer(words.data, np.uint8)
            upto = lambda hits: np.concatenate([[0], np.cumsum(hits)])[words.starts[words.first]]
            word_chars = np.diff(upto((data & 0xC0) != 0x80)) - n_words
            n_symbols = np.diff(upto(np.isin(data, list(SYMBOLS))))
            repeated = repeated_words(words)
            failed = (n_words < min_words) | (repeated > max_repeated * n_words)
            ratios, odd, fine = zip(*(compression(text, compressor) for text in texts), strict=True)
            columns = [
                n_words, word_chars, n_symbols, np.array([repeated_lines(t) for t in texts]), repeated,
                failed, ~failed & np.array(fine), np.array(ratios), np.array(odd),
            ]
            names = [column.split()[0] for column in COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, COLUMNS)


def text_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and verdict for every document in ``documents``."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet"))
