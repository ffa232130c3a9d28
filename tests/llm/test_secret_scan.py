"""Secret scans against Python's matcher, and the ledger's memory. All credentials here are invented."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from deskgrid.llm.secret_scan import LEDGER, VERSION, extend_ledger, find_secrets

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def plain(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_spans_equal_those_of_a_plain_matcher(spark):
    rng = random.Random(6)
    parts = ["password", "TOKEN", "api_key", "Secret", "=", ": ", "'", '"', " ", "é\U0001f600", "abcdef", "tok", "AKIA", "A1B2C3D4E5F6G7H8", "0a1b2c3d4e5f", "\n", "-"]
    texts = [None, "", "password=token:abcdefgh", "secret=" + "a" * 24, "x " * 100_000 + "token=abcdef"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    texts += texts[-20:]
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in enumerate(texts)], "text string, doc_id long, blob string, spans int")
    rows = find_secrets(docs, extend_ledger(docs)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}


def test_known_contents_are_not_scanned_again(spark):
    rows = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    first = extend_ledger(rows(["token=abcdef", "clean", "clean"]), spark.createDataFrame([], LEDGER))
    assert first.count() == 2 and {r.rules for r in first.collect()} == {VERSION}
    later = rows(["clean", "token=abcdef", "secret=abcdef"])
    added = extend_ledger(later, first)
    assert [len(r.spans) for r in added.collect()] == [1]
    assert sorted(len(r.spans) for r in find_secrets(later, first.unionByName(added)).collect()) == [0, 1, 1]
    assert extend_ledger(later, first.withColumn("rules", F.lit("0"))).count() == 3
    assert extend_ledger(rows([])).count() == 0


def test_rules_run_above_the_ledger_join(spark):
    docs = spark.createDataFrame([("token=abcdef",)], "text string")
    plan = extend_ledger(docs, spark.createDataFrame([("x", VERSION, [])], LEDGER))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join LeftAnti")
    assert "AKIA" in above and "AKIA" not in below
