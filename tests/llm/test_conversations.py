"""Conversation repair against a search through all repairs. All chat turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from blotter.llm.conversations import ConversationRepair, conversation_hashes
from blotter.llm.role_grammar import AUDIT, repair

TURNS = "conv_id bigint, turn bigint, role string, text string"


def every_repair(turns):
    """(cost, audit, roles) of all repairs with at most two inserted turns in one place."""
    ways = [(0, "", "")]
    for turn in [*turns, None]:
        for _ in range(2):
            ways += [(c + 3, a + "I", r + new) for c, a, r in ways for new in "ua"]
        ways = {w for w in ways if re.fullmatch("s?(ua)*u?", w[2]) and w[0] <= 4 * len(turns) + 6}
        if turn is None:
            return [w for w in ways if re.fullmatch("(s?(ua)+)?", w[2])]
        after = [(c + 4, a + "D", r) for c, a, r in ways]
        if turn != "x":
            kept = 3 * turn.isupper()
            after += [(c + kept, a + "K", r + turn.lower()) for c, a, r in ways]
            after += [(c + kept + 3, a + "R", r + new) for c, a, r in ways for new in "ua"]
        ways = list(after)


def test_repairs_are_the_cheapest_with_the_least_audit():
    chance = random.Random(3)
    for _ in range(150):
        turns = "".join(chance.choices("suaoSUAOx", (1, 6, 6, 1, 1, 2, 2, 1, 2), k=chance.randint(0, 4)))
        cost, plans, tail = repair(turns)
        assert (cost, ("".join(plans) + tail).translate(AUDIT)) == min(every_repair(turns))[:2], turns


def test_a_very_long_conversation_is_repaired_in_one_pass():
    cost, plans, tail = repair("s" + "ua" * 300_000 + "a")
    assert cost == 3 and len(plans) == 600_002 and "".join(plans) + tail == "K" * 600_001 + "uK"


def line(role, text):
    return f"{role}:{text}"


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."), (1, 3, "assistant", "So."),
        (1, 5, "user", " \n"), (1, 6, "user", "And then?"), (1, 7, "assistant", "It ends here without"),
        (2, None, "user", "Hi."), (2, 0, "user", "Hello?"), (2, 4, None, "Yes!"),
        (3, 2, "assistant", None), (None, None, "user", "Alone."),
    ]
    repaired = ConversationRepair(spark.createDataFrame(rows, TURNS).repartition(4))
    report = {r.conv_id: tuple(r)[1:] for r in repaired.report().collect()}
    # gaps, blank, duplicate, truncated, illegal neighbours, cost, audit
    assert report[1] == (2, 1, 1, 1, 2, 11, "KKKDDKK")
    assert report[2] == (3, 0, 0, 0, 2, 6, "KIKR")
    assert report[3] == (0, 1, 0, 0, 0, 4, "D")
    assert report[None] == (0, 0, 0, 0, 0, 3, "KI")
    turns = repaired.repaired_turns()
    told = {}
    for r in turns.orderBy("conv_id", "pos", "part").collect():
        told.setdefault(r.conv_id, []).append(line(r.role, r.text))
    assert told == {
        1: ["system:Be brief.", "user:Why?", "assistant:So.", "user:And then?", "assistant:It ends here without"],
        2: ["user:Hi.", "assistant:", "user:Hello?", "assistant:Yes!"],
        None: ["user:Alone.", "assistant:"],
    }
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(turns).collect()}
    assert hashes == {c: sha256("\n".join(lines).encode()).hexdigest() for c, lines in told.items()}


def test_long_conversations_and_no_conversations(spark):
    turns = spark.range(2_600).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text", "1 as pos"
    )
    repaired = ConversationRepair(turns)
    assert repaired.report().first()[1:] == (0, 0, 0, 0, 0, 0, "K" * 2_600)
    assert repaired.repaired_turns().count() == 2_600
    empty = ConversationRepair(spark.createDataFrame([], TURNS))
    assert empty.report().count() == 0 and conversation_hashes(empty.repaired_turns()).count() == 0
