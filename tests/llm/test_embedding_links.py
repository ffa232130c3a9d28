"""Links between embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from deskgrid.llm.embedding_links import embedding_links


def plain(rows: list) -> dict:
    usable = {}
    for i, vector, label, *_ in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            usable[i] = (np.array(vector, float), label)
    label_of = {i: i for i, *_ in rows}
    near = {i: set() for i in label_of}
    for i, (a, x) in usable.items():
        for j, (b, y) in usable.items():
            if i != j and x == y and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                near[i].add(j)
    for _ in rows:
        label_of = {i: min([label_of[i], *(label_of[j] for j in near[i])]) for i in label_of}
    return {i: (len(near[i]), label_of[i], label_of[i] == i) for i in label_of}


@pytest.mark.parametrize("block", [1000, 7])
def test_links_equal_those_of_all_pairs(spark, block):
    rng = np.random.default_rng(7)
    rows = []
    for group in range(12):
        centre = rng.standard_normal(16)
        for _ in range(12):
            rows.append((len(rows), (centre + 0.03 * rng.standard_normal(16)).tolist(), group % 3, "x"))
    rows += [(len(rows) + i, rows[0][1], 0, "x") for i in range(30)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0], [2.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links(table, block=block).collect()}
    assert got == plain(rows)


def test_most_links_at_the_limit_are_found(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        a, b = rng.standard_normal((2, 64))
        a /= np.linalg.norm(a)
        b -= (a @ b) * a
        b = 0.9802 * a + np.sqrt(1 - 0.9802**2) * b / np.linalg.norm(b)
        rows += [(2 * i, a.tolist(), 1), (2 * i + 1, b.tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sum(r.n_links for r in embedding_links(table).collect()) > 0.95 * 800
    assert embedding_links(table.limit(0)).collect() == []
