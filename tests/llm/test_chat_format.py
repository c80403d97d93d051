"""Formatted conversations can be read back exactly, and only allowed turns are in order."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerlens.llm import chat_format as cf

TURNS = "conv_id long, turn int, role string, text string, loss int"


def test_turns_and_loss_are_read_back(spark):
    rng = random.Random(7)
    # Made-up turns that hold the template's own marks.
    parts = ["### ", "#", "\\", "</turn>", "\n", "<", "/turn>", "User: ", "é👍", "ok ", "<\\/turn>"]
    rows = []
    for conversation in range(60):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["system", "user", "assistant", "tool: <x>", "", "=User", None])
            text = rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 12)))])
            rows.append((conversation, turn, role, text, 1))
    rows.append((60, 0, "assistant", "long " * 200_000, 1))
    found = cf.conversation_digests(cf.format_conversations(spark.createDataFrame(rows, TURNS)))
    found = {row.conv_id: row for row in found.collect()}
    assert len(found) == 61
    for conversation, row in found.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conversation]
        learnt = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_chars == len(learnt)
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_turn_order(spark):
    made_up = {
        1: ["system", "user", "assistant", "user", "assistant"],
        2: ["user", "user"],
        3: ["assistant"],
        4: ["user", "system"],
        5: ["user", "tool"],
        6: ["user", "assistant"],
    }
    rows = [(c, i, role, "hello", 0) for c, roles in made_up.items() for i, role in enumerate(roles)]
    segments = cf.format_conversations(spark.createDataFrame(rows, TURNS))
    fine = segments.groupBy("conv_id").agg(F.every("in_order").alias("fine")).collect()
    assert {row.conv_id for row in fine if row.fine} == {1, 6}
    text = "".join(row.text for row in segments.where("conv_id = 6").collect())
    assert text == "### User: hello</turn>\n### Assistant: hello</turn>\n"


def test_empty_table(spark):
    assert cf.format_conversations(spark.createDataFrame([], TURNS)).collect() == []
