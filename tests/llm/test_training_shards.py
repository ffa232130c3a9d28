"""Training shards: exact round trip of texts, places and file sizes."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from deskgrid.llm.permutation import permute
from deskgrid.llm.tokens import Encoder, default_vocabulary
from deskgrid.llm.training_shards import read_training_shards, record_type, training_shards, write_training_shards


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_takes_every_place_once(size):
    places = permute(np.arange(size), size, key=9)
    assert sorted(places.tolist()) == list(range(size))
    assert size < 17 or places.tolist() != permute(np.arange(size), size, key=10).tolist()


def test_pieces_encode_as_the_whole_text():
    rng = random.Random(2)
    encoder = Encoder(default_vocabulary())
    parts = ["é", "don't", "a", " ", "  ", "\n", "\t", " ", "　", "1", "!!", "ñ", "\x1c", " ", "中"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    tokens, n = encoder.encode([t.encode() for t in texts])
    expected = [encoder.encoding.encode_ordinary(t) for t in texts]
    assert n.tolist() == [len(e) for e in expected]
    assert tokens.tolist() == [t for e in expected for t in e]


def test_texts_come_back_from_the_shards(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", " ", "one", "word " * 20_000] + ["".join(rng.choice("ab é\n\U0001f600") for _ in range(90)) for _ in range(40)]
    rows = [(t, i, "x", 1) for i, t in enumerate(texts)] + [("one", 3, "x", 1), ("no id", None, "x", 1)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, tokens string, slot int")
    path = str(tmp_path / "shards")
    total = write_training_shards(docs, path, length=16, per_shard=50)
    records = read_training_shards(spark, path, length=16).collect()
    assert sorted(r.slot for r in records) == list(range(total))
    sizes = [f.stat().st_size for f in Path(path).glob("per_shard=50/shard=*/part-*")]
    assert sorted(sizes)[1:] == [50 * record_type(16).itemsize] * (-(-total // 50) - 1)
    encoder = Encoder(default_vocabulary())
    for i, text in enumerate(texts):
        if i == 3:
            continue
        parts = sorted((r for r in records if r.doc_id == i), key=lambda r: r.part)
        tokens = [t for r in parts for t in r.tokens]
        assert [r.part for r in parts] == list(range(len(parts)))
        assert tokens[-1] == encoder.end and encoder.encoding.decode(tokens[:-1]) == (text or "")
    assert [r.part for r in records if r.doc_id == 3] == [0, 0]
    assert sum(r.doc_id == -1 for r in records) == 1
    assert training_shards(docs.limit(0)).collect() == []
