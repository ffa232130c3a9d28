"""Near words and common spellings against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from deskgrid.llm.spelling import common_spellings, letter_runs, near_pairs, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary(rng: random.Random, size: int) -> list[str]:
    """Invented words with common beginnings and endings, many of them one or two edits apart."""
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "bababab", "éàüöñçé", "éàüöñçéé", "eàüöñçé"}
    while len(words) < size:
        word = rng.choice(["inter", "re", "", ""]) + "".join(rng.choices("aboéß", k=rng.randint(4, 7))) + rng.choice(["ation", "ing", ""])
        at = rng.randrange(len(word))
        words |= {w for w in (word, word[:at] + word[at + 1 :], word[:at] + "x" + word[at:]) if len(w) >= 7}
    return sorted(words)


@pytest.mark.parametrize("crowd", [0, 3, 10**9])
def test_every_pair_one_edit_apart_is_found_once(spark, crowd):
    words = vocabulary(random.Random(2), 400)
    got = [tuple(sorted(r)) for r in near_pairs(spark.createDataFrame([(w,) for w in words], "word string"), crowd).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)}


def test_forms_and_roots(spark):
    rng = random.Random(4)
    counts = {w: rng.choice([2, 3, 20, 25, 200, 250, 4_000]) for w in vocabulary(rng, 300)}
    rows = [("x", w, n) for w, n in counts.items()]
    got = {r.word: r for r in common_spellings(spark.createDataFrame(rows, "form string, word string, n long")).collect()}
    assert set(got) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 10 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), forms[word])
        assert got[word].form_n == (counts[forms[word]] if forms[word] else None)
    steps = 0
    for word in counts:
        root, far = word, 0
        while forms[root]:
            root, far = forms[root], far + 1
        assert got[word].root == root
        steps = max(steps, far)
    assert steps > 1


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 -- ?", "Straße ÉCOLE école X", "don't_stop", "longest " * 100_000 + "Longest\x00LONGEST", "œuvres Œuvres"]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, word string")
    words = Counter(r.word for r in letter_runs(docs).collect())
    assert words == Counter(
        {"straße": 1, "École": 1, "école": 1, "x": 1, "don": 1, "t": 1, "stop": 1, "longest": 100_002, "uvres": 2}
    )
    assert [tuple(r) for r in word_counts(letter_runs(docs)).collect()] == [("longest", 100_002)]
    assert common_spellings(word_counts(letter_runs(docs.limit(0)))).collect() == []
