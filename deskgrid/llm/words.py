"""Words of many texts at once, as NumPy arrays, for use inside Spark tasks.

A chunk of texts becomes one byte buffer in which every word is followed by
one space, so any run of consecutive words of a text is one slice of the
buffer. Words get integer ids that are equal exactly when the words are
(ids hold within one chunk only).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Upper-case ASCII letters to lower case, every other byte as it is.
LOWER = bytes(range(256)).lower()
# As LOWER, and every ASCII character that is neither a letter nor a digit becomes a space.
LOWER_ALPHANUMERIC = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)

CHUNK_BYTES = 2 << 20


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as bytes; a null is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


@dataclass
class Words:
    """``starts[i]:starts[i + 1]`` is word i with its space; text t has words ``first[t]:first[t + 1]``."""

    data: bytes
    starts: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def encode(self) -> tuple[np.ndarray, list[bytes]]:
        """An id for each word, and the distinct words (with their space) by id."""
        offsets = pa.py_buffer(self.starts.astype(np.int32))
        array = pa.Array.from_buffers(pa.binary(), len(self.starts) - 1, [None, offsets, pa.py_buffer(self.data)])
        coded = array.dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()

    def joined(self, begin: int, end: int) -> bytes:
        """Words ``begin`` to ``end`` (exclusive) joined by one space."""
        return self.data[self.starts[begin] : max(self.starts[end] - 1, self.starts[begin])]


def split_words(texts: list[bytes], table: bytes | None = None) -> Words:
    """Split at ASCII white space, after mapping each byte through ``table`` if given."""
    counts, parts = [0], []
    for text in texts:
        found = (text.translate(table) if table else text).split()
        counts.append(len(found))
        if found:
            parts.append(b" ".join(found))
    data = b" ".join(parts) + b" " if parts else b""
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    return Words(data, np.concatenate([[0], spaces + 1]), np.cumsum(counts))
