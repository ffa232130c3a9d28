"""Statistics of whole texts that tell prose from junk, whatever its language."""

from __future__ import annotations

import numpy as np

from deskgrid.llm.words import split_words

NAMES = (
    "log_words", "word_length", "capitals", "digits", "marks", "bars", "ends", "echoes", "repeated_pairs",
    "odd_words", "capital_words", "line_words",
)


def _byte_class(members: str) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[[ord(c) for c in members]] = 1
    return table


CAPITALS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _byte_class("0123456789")
MARKS = _byte_class("!\"#$%&'()*+-/:;<=>?@[\\]^_`{}~")
BARS = _byte_class("|")
ENDS = _byte_class(".,")


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``NAMES`` per text; shares are square-rooted, which evens out their spread.

    A text without words has zeros throughout.
    """
    words = split_words(texts)
    n = np.diff(words.first)
    out = np.zeros((len(texts), len(NAMES)))
    full = n > 0
    if not full.any():
        return out
    first, count = words.first[:-1][full], n[full]
    data = np.frombuffer(words.data, np.uint8)
    per_text = lambda values: np.add.reduceat(values, first, dtype=np.int64)
    per_word = lambda table: np.add.reduceat(table[data], words.starts[:-1])
    length = np.diff(words.starts) - 1
    size = np.maximum(per_text(length), 1)

    ids = words.encode()[0].astype(np.int64)
    of = words.text_of
    echo = np.concatenate([[False], (ids[1:] == ids[:-1]) & (of[1:] == of[:-1])])
    pairs = np.stack([of[1:], ids[:-1] << 32 | ids[1:]])[:, of[1:] == of[:-1]]
    order = np.lexsort(pairs[::-1])
    again = np.concatenate([[False], (np.diff(pairs[:, order]) == 0).all(axis=0)]) if len(order) else np.zeros(0, bool)
    repeated = np.bincount(pairs[0, order[again]], minlength=len(texts))[full]

    marks, capitals = per_word(MARKS), per_word(CAPITALS)
    lines = np.array([t.count(b"\n") + 1 for t in texts])[full]
    share = lambda part, whole: np.sqrt(part / whole)
    out[full] = np.column_stack([
        np.log1p(count),
        np.log(size / count),
        share(per_text(capitals), size),
        share(per_text(per_word(DIGITS)), size),
        share(per_text(marks), size),
        share(per_text(per_word(BARS)), size),
        share(per_text(per_word(ENDS)), size),
        share(per_text(echo), count),
        share(repeated, count),
        share(per_text(marks > 0), count),
        share(per_text(capitals > 1), count),
        np.log(count / lines),
    ])
    return out
