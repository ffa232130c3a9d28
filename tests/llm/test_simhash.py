"""SimHash near duplicates against a plain computation over all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from deskgrid.llm.components import components
from deskgrid.llm.simhash import close_links, fingerprints, keep_one_of_each, near_duplicates

SCHEMA = "text string, doc_id long, id string, component string"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def groups(ids: dict[int, int], distance: int = 3) -> dict[int, int]:
    """The smallest id reachable, by repeated merging over all pairs."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (ids[i] ^ ids[j]).bit_count() <= distance and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "a b c\x0bd", "  x"]
    for _ in range(8):
        words = [rng.choice(vocabulary) for _ in range(120)]
        for _ in range(4):
            edited = list(words)
            edited[rng.randrange(120)] = "EDIT"
            texts.append(" ".join(edited))
    rows = [(t, 100 - i, "x", None) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for t, i, *_ in rows}
    expected = groups(prints)
    assert got == {i: (prints[i], expected[i]) for i in prints}
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["text", "doc_id", "id", "component"]
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_rows_are_kept_by_text_whatever_their_ids(spark):
    long = " ".join(f"w{i}" for i in range(5_000))
    rows = [
        (long, None, "a", ""), (long, None, "a", ""), (long + " end", None, "b", ""), ("quite another text here", None, "c", ""),
        ("five words of one id", 5, "d", ""), ("five words of one id", 5, "d", ""), ("others that share its id", 5, "e", ""), (None, 6, "f", ""), ("", 7, "g", ""),
    ]
    kept = [r.id for r in keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(kept) == 5 and {"c", "d", "e", "f"} < set(kept)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_crowded_keys_give_the_same_groups(spark, crowd):
    rng = random.Random(crowd)
    centre = rng.getrandbits(64)
    prints = {centre}
    for _ in range(60):
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    ids = dict(enumerate(sorted(prints)))
    rows = [(i, f - 2**64 if f >> 63 else f) for i, f in ids.items()]
    links = close_links(spark.createDataFrame(rows, "id long, fingerprint long"), crowd=crowd)
    found = {r.id: r.component for r in components(links).collect()}
    assert {i: found.get(i, i) for i in ids} == groups(ids)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100), (201, 200), (200, 201)]
    found = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {200: 200, 201: 200}


def test_empty_table_and_very_long_text(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == []
    long = spark.createDataFrame([("word " * 300_000, 1, "", "")], SCHEMA)
    assert fingerprints(long).first().fingerprint % 2**64 == plain_fingerprint("word word word")
