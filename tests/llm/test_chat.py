"""Chat examples: what is trained on, and an exact way back to the turns."""

from __future__ import annotations

import hashlib

from deskgrid.llm.chat import conversation_digests, format_conversations

SCHEMA = "text string, conv_id long, turn long, role string, n_turns int"
# Invented turns, with texts that look like the marks of this format and of others.
TURNS = [
    ("<turn user>\n", 1, 0, "user", 0), ("\\</turn>\n<\\\\turn", 1, 1, "assistant", 0), (None, 1, 2, "user", 0),
    ("é\U0001f600 $1 \\", 1, 3, "assistant", 0), ("end", 1, 4, "user", 0),
    ("### Assistant: </turn> ok", 2, 5, "we>ird\n r+le%", 0), (None, 3, 1, "assistant", 0), ("b", 4, None, None, 0),
    ("twice", 5, 1, "assistant", 0), ("twice", 5, 1, "assistant", 0), ("word " * 50_000, 6, 1, "assistant", 0),
]


def test_turns_and_trained_text_come_back(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    examples = format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    got = {r.conv_id: r for r in conversation_digests(examples).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    for conversation, row in got.items():
        turns = [(t[3] or "", t[0] or "") for t in TURNS if t[1] == conversation]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), sha(trained))
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_reply_has_all_earlier_turns_as_context(spark):
    rows = [("hi", 1, 0, "user", 0), ("yes", 1, 1, "assistant", 0), ("so", 1, 2, "user", 0), ("no", 1, 3, "assistant", 0)]
    examples = sorted(format_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.n_turns)
    first = "<turn user>\nhi</turn>\n<turn assistant>\nyes</turn>\n"
    assert [r.text for r in examples] == [first, first + "<turn user>\nso</turn>\n<turn assistant>\nno</turn>\n"]
    assert [r.text[r.loss_begin : r.loss_end] for r in examples] == ["yes", "no"]
