"""Formatted conversations hold exactly their turns; all texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from cadenza.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string, number string, loss int"
PARTS = ["<|im_end|>", "<\\|im_end|>", "[INST]", "[\\\\/INST]", "</s>", "<s>", "<", "[", "\\", "é日本", "|im_sep|>", "word ", "\n", "𝄞"]


def made_up(rng, n):
    return "".join(rng.choice(PARTS) for _ in range(n))


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(9)
    rows = [(i % 60, rng.randrange(6), rng.choice(["user", "assistant", "system", None, "<|im_sep|>\nassistant"]), made_up(rng, rng.randrange(12))) for i in range(400)]
    rows += [(70, 0, "user", None), (71, None, "assistant", "late"), (71, 1, "assistant", ""), (None, 1, "assistant", "a"), (None, 0, "user", "b")]
    return [*rows, rows[3], rows[3], (72, 0, "assistant", "long </s>" * 300_000)]


def expected(turns):
    found = defaultdict(list)
    for conv, turn, role, text in turns:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, rows in found.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2].encode(), r[3].encode()))
        learnt = "".join(r[3] for r in rows if r[2] == "assistant")
        whole = "".join(f"{r[2]}\n{r[3]}\n" for r in rows)
        out[conv] = (len(rows), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return out


def test_every_turn_is_read_back(spark, turns):
    table = spark.createDataFrame([(*t, "clash", 1) for t in turns], SCHEMA).repartition(3)
    formatted = chat_format.format_chats(table)
    rows = {r.conv_id: tuple(r[1:5]) for r in chat_format.chat_digests(formatted).collect()}
    assert rows == expected(turns)
    assert formatted.where("conv_id = 70").first().text == "<|im_start|>user<|im_sep|><|im_end|>"
    assert chat_format.chat_digests(chat_format.format_chats(table.limit(0))).count() == 0


def test_long_conversations_come_in_parts(monkeypatch, turns):
    import pyarrow as pa

    monkeypatch.setattr(chat_format, "PART_BYTES", 100)
    monkeypatch.setattr(chat_format, "COPIED_AT_ONCE", 50)
    rng = random.Random(1)
    rows = [(conv, number, rng.choice(["user", "assistant"]), made_up(rng, 9)) for conv, n in ((1, 2), (2, 90), (3, 1), (4, 7)) for number in range(1, n + 1)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + 8])], names=["conv_id", "number", "role", "text"]) for i in range(0, len(rows), 8)]
    formatted = list(chat_format._formatted(iter(batches)))
    parts = [r for b in formatted for r in b.to_pylist()]
    assert len([p for p in parts if p["conv_id"] == 2]) > 3
    said = [(p["conv_id"], p["first_turn"] + i, *turn) for p in parts for i, turn in enumerate(chat_format.read_chat(p["text"]), 1)]
    assert said == rows
    digests = {r["conv_id"]: tuple(r.values())[1:5] for b in chat_format._digests(iter(formatted)) for r in b.to_pylist()}
    assert digests == expected(rows)
