"""Byte strings that occur earlier, against a look at every string in order."""

from __future__ import annotations

import random

import numpy as np
import pytest

from deskgrid.llm import repeated_bytes
from deskgrid.llm.minimisers import STRING, grams, repeated_spans
from deskgrid.llm.suffix_levels import Collision, SuffixLevels


def plain(texts: list, window: int) -> list[tuple]:
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                gone[i : i + window] = [True] * window
            seen.add(data[i : i + window])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("size", [1, 2, 3, 7, 16])
def test_grams_are_equal_when_their_units_are(size):
    units = np.random.default_rng(1).integers(0, 2, 500).astype(np.uint64)
    found: dict[tuple, int] = {}
    for i, value in enumerate(grams(units, size).tolist()):
        assert found.setdefault(tuple(units[i : i + size]), value) == value
    assert len(set(found.values())) == len(found) and i == 500 - size


def test_levels_stay_few_and_know_all_that_came_before():
    rng = random.Random(2)
    levels, seen = SuffixLevels(4), set()
    for _ in range(60):
        data = bytes(rng.choice(b"ab\0c") for _ in range(40))
        known = levels.add(np.frombuffer(data, np.uint8), np.arange(37))
        for i in range(37):
            assert known[i] == (data[i : i + 4] in seen)
            seen.add(data[i : i + 4])
    assert len(levels.levels) <= 8


def test_windows_of_one_hash_are_told_apart_with_another_seed(monkeypatch):
    weak = lambda self, text: grams(text.astype(np.uint64) // (1 if self.seed else 2), self.window)
    monkeypatch.setattr(SuffixLevels, "hashes", weak)
    with pytest.raises(Collision):
        SuffixLevels(3).add(np.frombuffer(b"bbbccc", np.uint8), np.arange(4))
    strings = np.zeros(2, STRING)
    strings["doc_id"], strings["windows"], strings["size"] = [1, 2], 2, 4
    assert len(repeated_bytes.repeated_earlier(strings, [b"abcb", b"abbb"], 3)) == 0
    assert repeated_bytes.repeated_earlier(strings, [b"abcb", b"xabc"], 3)[["doc_id", "begin", "end"]].tolist() == [(2, 1, 4)]


@pytest.mark.parametrize("window", [6, 100])
def test_removal_equals_a_look_at_every_string(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_bytes, "BATCH", 300)
    rng = random.Random(window)
    words = lambda n: "".join(rng.choice("abcé \n\0") for _ in range(n))
    shared = [words(rng.randint(window - 2, 3 * window)) for _ in range(5)]
    texts = [None, "", words(window - 1), "a" * 3 * window, "ab" * 2 * window, shared[0], shared[0]]
    texts += [words(rng.randint(0, 80)) + rng.choice(shared) + words(30) for _ in range(60)]
    rows = [(t, i, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, kept int, text_key string").repartition(5)
    result = repeated_bytes.remove_repeated_bytes(docs, window).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in result} == dict(enumerate(plain(texts, window)))


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], schema), 3).collect() == []
    rows = [(1, "abcd"), (1, "abcd"), (1, "xyz"), (2, "_abcd"), (None, "uvw")]
    got = sorted(bytes(r.kept) for r in repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, schema), 3).collect())
    assert got == [b"_", b"abcd", b"abcd", b"uvw", b"xyz"]


def test_a_phrase_with_different_text_around_it_is_shared_out(spark):
    """No call gets all strings around the phrase, and what is found stays the same."""
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    phrases = ["a common phrase.", "one that is nearly as long as a window"]
    texts = [letters(50) + phrases[i % 2] + letters(50) for i in range(300)]
    texts += [t[20:100] for t in texts[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    result = repeated_bytes.remove_repeated_bytes(docs, 40, crowd=20).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in result} == dict(enumerate(plain(texts, 40)))

    def match(strings, found):
        for value in np.unique(strings["value"]):
            assert len({t for t, v in zip(found, strings["value"], strict=True) if v == value}) <= 20
        return repeated_bytes.repeated_earlier(strings, found, 40)

    keyed = docs.selectExpr("doc_id", "0 as text_key", "text")
    assert repeated_spans(keyed, 40, 12, repeated_bytes.byte_units, match, keep_first=True, crowd=20).count() > 0
