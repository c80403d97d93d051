"""Conversation repair against all edit lists of short, made-up conversations."""

import hashlib
import itertools
import random
import re

from ledgerlens.llm import turn_repair as tr

TURNS = "conv_id long, turn long, role string, text string, conv int"
SOUND = re.compile(r"(s?(ua)+)?")
INITIAL = " sua"


def by_trial(codes: bytearray) -> str:
    """The cheapest edit list, least in order, found by trying all with up to two insertions a place."""
    best = None
    for own in itertools.product("KRD", repeat=len(codes)):
        for gaps in itertools.product(range(3), repeat=len(codes) + 1):
            audit, roles, cost = "", "", 0
            for edit, gap, code in itertools.zip_longest(own, gaps, codes):
                for step in "I" * gap + (edit or ""):
                    audit += step
                    due = "a" if roles.endswith("u") else "u"
                    fault = code % 4 if code is not None and step != "I" else 0
                    if step == "D":
                        cost += 3
                        continue
                    cost += {"K": 0, "R": 2, "I": 2}[step] + (fault == tr.TRUNCATED)
                    cost += 1000 * (fault in (tr.BLANK, tr.DUPLICATE))
                    roles += INITIAL[code // 4] if step == "K" else due
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best[1]


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    short = [bytearray(codes) for n in range(3) for codes in itertools.product(range(16), repeat=n)]
    longer = [bytearray(rng.choices(range(16), k=3)) for _ in range(40)]
    for codes in short + longer:
        assert "".join(tr.cheapest_edits(codes)) == by_trial(codes), list(codes)


def test_a_long_conversation_is_repaired_like_its_short_parts():
    # A user's turn without an answer, 5,000 times over.
    edits = tr.cheapest_edits(bytearray([tr.USER * 4] * 5000))
    assert "".join(edits) == "KR" * 2500


def test_turns_come_back_with_faults_edits_and_counts(spark):
    rows = [
        (1, 0, "user", "Made-up question?", 9),
        (1, 2, "assistant", "Made-up answer", 9),
        (1, 3, "assistant", " \t", 9),
        (1, 5, "user", "Made-up question?", 9),
        (1, 5, "user", "Thanks.", 9),
        (2, None, None, None, 9),
        (3, None, "user", "Hello.", 9),
        (3, None, "user", "Hello.", 9),
        (3, 4, "user", "Hello.", 9),
        (None, 1, "user", "No conversation.", 9),
    ]
    edited = tr.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3))
    found = {row.conv_id: row[1:] for row in tr.conversation_findings(edited).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    first = "user:Made-up question?\nassistant:Made-up answer\nuser:Thanks.\nassistant:"
    assert found == {
        1: (2, 1, 1, 1, 2, 1 + 3 + 3 + 2, "KKDDKI", digest(first)),
        2: (0, 1, 0, 0, 0, 3, "D", digest("")),
        3: (0, 0, 2, 0, 2, 8, "KDDI", digest("user:Hello.\nassistant:")),
    }
    faults = [(r.turn, r.fault, r.new_role) for r in edited.where("conv_id = 1").collect()]
    assert faults == [
        (0, None, "user"),
        (2, "truncated", "assistant"),
        (3, "blank", None),
        (5, "duplicate", None),
        (5, None, "user"),
        (None, None, "assistant"),
    ]


def test_no_conversations_give_no_rows(spark):
    assert tr.conversation_findings(tr.repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
