"""Secret scans: patterns, learned formats and held-out strings. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import string

from blotter.llm import credentials
from blotter.llm.credentials import Formats, find_strings, learn_formats, run_secret_scan, scan_secrets
from blotter.llm.format_automata import Background, add_counts, count_states, infer

_random = random.Random(11)
ALPHANUMERIC = string.ascii_letters + string.digits


def key(prefix="", n=36, alphabet=ALPHANUMERIC):
    return prefix + "".join(_random.choices(alphabet, k=n))


def ordinary():
    words = ["".join(_random.choices("aeioulnrst", k=_random.randint(3, 9))) for _ in range(4)]
    return _random.choice("-_./").join(words) + _random.choice(["-2021", ".v2", "/7"]) + "x"


def test_patterns_keep_their_order_and_limits():
    text = 'Token = "abc123" é password:short API_KEY=AKIA' + "Q" * 16 + " token:token:abcdefgh " + "0" * 24 + " AKIASHORT ſecret=abcdefgh"
    spans = [f[:3] for f in find_strings(text)]
    assert spans == [
        ("assign", 0, 15), ("assign", text.index("API"), text.index("Q ") + 1), ("access", text.index("AKIA"), text.index("Q ") + 1),
        ("hex", text.index("0" * 24), text.index("0" * 24) + 24),
    ]


def test_learned_formats_hold_for_held_out_strings():
    formats = Formats(
        {"assign": [key("ghx_") for _ in range(400)] + [key("sk-live-", 24) for _ in range(300)], "hex": [key("", 40, "0123456789abcdef") for _ in range(300)]},
        [ordinary() for _ in range(500)],
    )
    assert all(formats.kind_of(key("ghx_")) == "assign" for _ in range(200))
    assert all(formats.kind_of(key("sk-live-", 24)) == "assign" for _ in range(200))
    assert all(formats.kind_of(key("", 40, "0123456789abcdef")) == "hex" for _ in range(200))
    others = [ordinary() for _ in range(500)] + [key("ghx_", 30), key("ghx_", 37), key("", 40), key("", 4_000)]
    assert [o for o in others if formats.kind_of(o)] == []


def test_states_merge_to_one_per_position():
    automaton = infer([key("", 32, "0123456789abcdef") for _ in range(3_000)])
    assert len(automaton.steps) == 33
    long = infer(["k" * 5_000 + str(i) for i in range(10)])
    assert len(long.steps) == 5_002


def test_formats_are_learned_from_every_value(spark, monkeypatch):
    monkeypatch.setattr(credentials, "EXAMPLES", 100)
    made = random.Random(5)
    keys = ["ghx_" + "".join(made.choices(ALPHANUMERIC, k=36)) for _ in range(2_100)]
    others = [f"{'/'.join(made.choices(['one', 'Two', 'a-b'], k=5))}.v{i}" for i in range(2_000)]
    labelled = spark.createDataFrame([("assign", k) for k in [*keys[:2_000], *keys[:50]]], "kind string, value string")
    formats = learn_formats(labelled, spark.createDataFrame([(o,) for o in others], "value string"))
    assert all(formats.kind_of(k) == "assign" for k in keys[2_000:])
    assert [o for o in others if formats.kind_of(o)] == []
    assert [formats.background.score(o) for o in others] == [Background(others).score(o) for o in others]


def test_parts_add_up_to_all_examples():
    made = random.Random(6)
    examples = [made.choice(["ghx_", "sk-"]) + "".join(made.choices(ALPHANUMERIC, k=20)) for _ in range(1_500)]
    examples += ["zq" + "7" * made.choice([30, 31]) + str(i) for i in range(100)]
    total = count_states(examples[:500])
    for i in range(500, len(examples), 500):
        add_counts(total, count_states(examples[i : i + 500]))
    assert round(total[0][0].passed, 6) == len(examples)
    assert round(sum(s.ended for level in total for s in level), 6) == len(examples)


def test_keys_without_a_name_are_found_by_their_format(spark):
    texts = [f"Settings: token = {key('ghx_')} and more" for _ in range(60)]
    texts += [f"See {ordinary()} for details." for _ in range(60)]
    lone = f"We saw é {key('ghx_')}. Then nothing"
    texts += [lone, lone, None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(docs).collect()}
    assert spans == {
        i: [("assign", 10, 58)] if i < 60 else [("assign_format", 9, 49)] if i in (120, 121) else [] for i in range(len(texts))
    }


def test_tables_without_secrets_or_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Only words."), (2, None)], "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = run_secret_scan(spark, str(tmp_path)).collect()
    assert {tuple(r)[1:4] for r in rows} == {(0, 0, 0)} and {r.spans for r in rows} == {""}
    assert scan_secrets(docs.where("false")).count() == 0
