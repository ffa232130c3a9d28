"""Mixing sources: targets against a step-by-step sharing out, and what each document gives."""

from __future__ import annotations

import random
from collections import defaultdict

from deskgrid.llm.mixing import mix, mixed_documents


def plain_targets(sizes: dict) -> dict:
    """Share out by weight; whatever exceeds a source's limit is shared again among the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(3)
    sources = ["a", "B", "é", "zz", "", None, "tiny"]
    rows = []
    for i in range(1500):
        source = "a" if i % 3 == 0 else rng.choice(sources[:-1])
        rows.append((" \t".join(["w"] * rng.choice([0, 1, 9, 80, 400])), i, source, "x", 1))
    rows += [(None, 2000, "a", "x", 1), ("two words", 2001, "tiny", "x", 1), ("w " * 50_000, 2002, "B", "x", 1), rows[1], rows[1]]
    docs = spark.createDataFrame(rows, "text string, doc_id long, source string, size string, part int")
    got = mix(docs).collect()
    assert sorted(got) == sorted(mix(docs.repartition(5)).collect())
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for t, i, *_ in rows)
    source_of, size, taken = {i: s for _, i, s, *_ in rows}, defaultdict(int), defaultdict(int)
    for r in got:
        size[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    expected = plain_targets(size)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == size[source] and abs(r.target - expected[source]) < 0.01
    assert all(abs(taken[s] - expected[s]) <= 100 + 0.01 * expected[s] for s in size), (taken, expected)
    repeated = mixed_documents(docs)
    assert repeated.columns == docs.columns
    words = defaultdict(int)
    for r in repeated.collect():
        words[r.source] += len(r.text.split())
    assert words == {s: n for s, n in taken.items() if n}


def test_documents_are_cut_rather_than_lost(spark):
    first = "one\n two  three\tfour " + "more " * 996
    rows = [(first, None, "a"), ("b " * 1000, 7, "b"), ("c " * 1000, 7, "b"), ("d " * 1000, 7, "c"), ("d " * 1000, 7, "c"), (" ", 8, "c")]
    docs = spark.createDataFrame(rows, "text string, doc_id long, source string")
    taken, mixed = mix(docs).collect(), mixed_documents(docs).collect()
    said = [r.text for r in mixed if r.source == "a"]
    assert sum(len(t.split()) for t in said) == sum(r.taken for r in taken if r.doc_id is None) > 0
    assert all(first.startswith(text) for text in said)
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in taken)
    assert any(len(r.text.split()) < 1000 for r in mixed)


def test_tables_without_words(spark):
    schema = "doc_id long, text string, source string"
    assert mix(spark.createDataFrame([], schema)).collect() == []
    assert [tuple(r) for r in mix(spark.createDataFrame([(1, None, None)], schema)).collect()] == [(1, 0, 0, 0.0, 0)]
