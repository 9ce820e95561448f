"""Corpus operators against libraries, brute force and hand-made documents.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import bpe, components, decontamination, licences, line_dedup, near_duplicates, passages, pieces
from blotter.llm import quality, sharding, token_files
from blotter.llm.scratch import Scratch

SCHEMA = "doc_id bigint, text string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    None, "", " ", "a  b", "\n \n", "x<|endoftext|> y", "!<|endoftext|>!", "it's  we're\t123 é́", "日本語 🎉🎉",
    "a" * 3000, "▁▁ a▁b", "\0 a", "<s> <0x0A>", "word " * 40_000, " lead and trail ",
]
_random = random.Random(5)


def prose(n: int) -> str:
    """Invented words that repeat rarely."""
    return " ".join("".join(_random.choices("aeioubdklmnrst", k=_random.randint(3, 8))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def test_bpe_equals_the_library_and_decodes_back(spark):
    library = Tokenizer.from_file(TOKENIZER)
    encoded = bpe.encode_documents(frame(spark, ODD), TOKENIZER)
    decoded = encoded.select("doc_id", "token_ids", bpe.decode_ids(F.col("token_ids"), TOKENIZER).alias("back"))
    for row in decoded.collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counted = pieces.count_document_tokens(frame(spark, ODD), PIECES).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(library.encode(t or "")) for i, t in enumerate(ODD)}


def test_token_files_read_back_in_order(spark):
    library = Tokenizer.from_file(TOKENIZER)
    texts = ODD + [prose(80) for _ in range(60)]
    path = Scratch(spark, "test").path("tokens")
    token_files.write_token_files(frame(spark, texts).repartition(5), path, TOKENIZER)
    rows = token_files.read_token_files(spark, path).orderBy("key").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.token_ids) == (start, ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    place = token_files.token_index(spark, path).where("key = 20").first()
    single = token_files.TokenReader(path).read(place.file, place.offset, place.n_bytes)
    assert single.tolist() == rows[20].token_ids


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = Scratch(spark, "test").path("tokens")
    token_files.write_token_files(none, path, TOKENIZER)
    assert token_files.read_token_files(spark, path).count() == 0
    assert sharding.balanced_shards(none, 3).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert quality.quality_ledger(none).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contaminated(none, items).count() == 0


def test_shards_are_contiguous_and_even(spark):
    docs = frame(spark, [None, "", *["x" * _random.randint(0, 90) for _ in range(400)]])
    docs = docs.unionByName(docs.where("doc_id < 9")).withColumn("shard", F.lit("old"))
    rows = sharding.balanced_shards(docs, 4).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    sizes = [0] * 4
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        sizes[shard] = sum(len(r.text or "") + 1 for r in own)
    assert max(sizes) - min(sizes) <= 2 * 91


def test_quality_ledger_and_policies(spark):
    good = prose(70)
    texts = [None, "few words", good, "one two three " * 30, "\n".join([good, *["same line"] * 4]), good.replace(" ", "### ")]
    ledger = quality.quality_ledger(frame(spark, texts))
    rows = {r.doc_id: r for r in ledger.collect()}
    assert rows[0].n_words == 0 and rows[0].failures & quality.BASE.mask
    assert rows[2].failures == 0 and rows[2].n_words == 70 and rows[2].word_chars == len(good) - 69
    assert rows[3].n_repeat_words == 90
    assert rows[4].n_dup_lines == 3 and rows[5].n_symbols == 69 * 3
    kept = quality.keep_good_documents(frame(spark, texts)).collect()
    assert [r.doc_id for r in kept] == [2]
    ablation = {r.rule: (r.failed, r.rejected_only_by_it) for r in quality.policy_ablation(ledger, quality.BASE).collect()}
    assert ablation == {"few_words": (2, 2), "repeated_phrases": (1, 1)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (None, 5)], "a bigint, b bigint")
    found = components.connected_components(links, Scratch(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(120).split() for _ in range(3)]
    texts = [None, "", "three words only", "Three  words only", prose(90)]
    for words in base:
        for changes in (0, 0, 1, 2, 3, 4, 6):
            copy = list(words)
            for i in _random.sample(range(len(copy)), changes):
                copy[i] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), component[i]) for i in range(len(texts))
    }
    assert {r.doc_id for r in rows if r.kept} == set(component)
    left = near_duplicates.drop_near_duplicates(frame(spark, texts).withColumn("gone", F.lit(1)))
    assert left.columns == ["doc_id", "text", "gone"] and {r.doc_id for r in left.collect()} == set(component)


def without_repeats(texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[i] = (bytes(b for b, r in zip(data, removed) if not r), int((np.diff(removed.astype(int)) == 1).sum() + removed[0]))
    return want


def test_repeated_passages_equal_brute_force(spark):
    shared, periodic = prose(40), "ab" * 150
    texts = [prose(60) + shared, None, "", shared + prose(20), prose(9) + shared[7:160] + "é" * 120, periodic, periodic, "é" * 80]
    want = without_repeats(texts)
    rows = passages.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in rows} == want


def test_a_line_shared_by_many_documents_is_not_indexed_in_one_task(spark, monkeypatch):
    line, ends = prose(12)[:60], [prose(20) for _ in range(8)]
    texts = [prose(20) + line + ends[i % 8] for i in range(60)]
    index = passages._index_bucket

    def bounded(rows):
        assert len(rows) < 60
        return index(rows)

    monkeypatch.setattr(passages, "_index_bucket", bounded)
    monkeypatch.setattr(passages, "CROWDED", 5, raising=False)
    rows = passages.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in rows} == without_repeats(texts)


def test_similar_lines_keep_their_first_line(spark):
    line, other = prose(40), prose(40)
    changed = line.rsplit(" ", 1)[0] + " end"
    texts = [f"{line}\nshort line", f"{other}\n{changed}\nshort line", None, line.upper(), prose(30), "字" * 60 + "甲", "字" * 60]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[0].dropped_lines is None
    assert rows[1].text == other and rows[1].dropped_lines == [1, 2]
    assert rows[2].text is None and rows[3].text == "" and rows[4].text == texts[4]


def test_copies_of_short_lines_and_of_lines_without_spaces_go(spark):
    unspaced = "昨天下午我们在学校图书馆看书然后一起走路回家吃晚饭"
    texts = [f"one two\n\n{unspaced}\n.", f"One two\n\n \n{unspaced}\none three\n.", "three two\n\u3000"]
    rows = line_dedup.repeated_lines(frame(spark, texts)).collect()
    assert {r.doc_id: r.dropped for r in rows} == {1: [0, 3, 5]}


def shingles(line):
    return {line[i : i + 5] for i in range(len(line) - 4)}


def test_lines_with_one_changed_word_are_found(spark):
    lines, similar = [], set()
    for i in range(400):
        line = prose(10 + i % 30)
        words = line.split()
        words[_random.randrange(len(words))] = "other"
        lines += [line, " ".join(words)]
        a, b = shingles(lines[-2]), shingles(lines[-1])
        if len(a & b) >= 0.8 * len(a | b):
            similar.add(2 * i + 1)
    dropped = {r.doc_id for r in line_dedup.repeated_lines(frame(spark, lines)).collect()}
    assert dropped <= similar and len(similar) > 200 and len(dropped) >= 0.95 * len(similar)


def test_similar_lines_among_unlike_ones_with_the_same_phrase_are_found(spark):
    phrase = prose(60)
    lines = [f"{phrase} {prose(60)}" for _ in range(40)]
    lines += [f"{line} end" for line in lines]
    dropped = {r.doc_id for r in line_dedup.repeated_lines(frame(spark, lines)).collect()}
    assert dropped == set(range(40, 80))


def test_stored_steps_of_line_comparison_are_no_larger_than_the_lines(spark, monkeypatch):
    long = [prose(2_000) for _ in range(30)]
    lines = long + [f"{line} end" for line in long]
    sizes, keep = [], line_dedup.Scratch.keep

    def measured(self, df, name):
        kept = keep(self, df, name)
        sizes.append(sum(f.stat().st_size for f in Path(kept.scratch_path.removeprefix("file:")).glob("part-*")))
        return kept

    monkeypatch.setattr(line_dedup.Scratch, "keep", measured)
    dropped = {r.doc_id for r in line_dedup.repeated_lines(frame(spark, lines)).collect()}
    assert dropped == set(range(30, 60)) and 0 < max(sizes) <= sum(map(len, lines))


def test_stored_steps_leave_no_shuffle_files(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    counts = spark.range(1_000).groupBy((F.col("id") % 7).alias("k")).count()
    before = tracker.shuffleStatuses().size()
    assert Scratch(spark, "test").keep(counts, "counts").count() == 7
    assert tracker.shuffleStatuses().size() <= before + 1  # the count of the stored rows has a shuffle of its own


def test_an_input_column_named_like_the_cut_lines_stays(spark):
    docs = frame(spark, ["same line", "same line"]).withColumn("dropped_lines", F.lit("mine"))
    cut = line_dedup.drop_repeated_lines(docs)
    assert cut.columns[-2:] == ["dropped_lines", "dropped_lines_"]
    assert [(r.text, r.dropped_lines, r.dropped_lines_) for r in cut.orderBy("doc_id").collect()] == [
        ("same line", "mine", None),
        ("", "mine", [0]),
    ]


def test_line_groups_equal_brute_force(spark):
    lines = []
    for words in (prose(n).split() for n in (9, 14, 30, 80)):
        for changes in (0, 0, 1, 1, 2, 3):
            copy = list(words)
            for i in _random.sample(range(len(copy)), changes):
                copy[i] = "changed"
            lines.append(" ".join(copy))
    _random.shuffle(lines)
    sets = [shingles(x) for x in lines]
    component = list(range(len(lines)))
    for _ in lines:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if len(a & b) >= 0.8 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = line_dedup.repeated_lines(frame(spark, lines)).collect()
    assert {r.doc_id for r in rows} == set(range(len(lines))) - set(component)


def test_reworded_benchmark_items_are_found(spark):
    question = "Mary buys 12 apples for 3 dollars each and later Peter takes 12 of them so how much money is left for her"
    changed = question.replace("12", "7").replace("Mary", "Anna").replace("3", "5")
    mixed = question.replace("12", "7", 1).replace("3", "5")
    texts = [prose(50), f"{prose(20)} {changed} {prose(20)}", None, question, prose(5)]
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None), (4, prose(30))], "item_id bigint, text string")
    found = decontamination.contaminated(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 1)}
    assert decontamination.drop_contaminated(frame(spark, texts), items).count() == 3
    assert mixed != changed


def word_problem(values):
    """A made-up question of several sentences; names and numbers vary."""
    a, b, n, m, k = values
    return (
        f"{a} runs a small bakery near the harbour. Every morning {a} bakes {n} loaves of bread before the shop opens. "
        f"{b} comes by with a van and takes {m} loaves to the market square. {b} pays {k} dollars for each of them at once. "
        f"How much money does {a} have when the van has left the yard?"
    )


def test_reworded_questions_of_several_sentences_are_found(spark):
    names = ["Anna", "Peter", "Maria", "Omar", "Ingrid", "Tom", "Lucia", "Wei"]
    chosen = [(*_random.sample(names, 2), *_random.sample(range(2, 90), 3)) for _ in range(40)]
    other = "Peter paints a long fence behind the old school. Every day Peter uses 3 buckets of paint before it gets dark. How many days does he need?"
    texts = [f"{prose(20)}. {word_problem(c)} {prose(20)}" for c in chosen] + [f"{prose(20)}. {other} {prose(9)}"] * 5
    items = spark.createDataFrame([(1, word_problem(("Mary", "John", 12, 7, 3)))], "item_id bigint, text string")
    found = {r.doc_id for r in decontamination.contaminated(frame(spark, texts), items).collect()}
    assert len(found & set(range(40))) >= 36 and not found - set(range(40))


def test_benchmark_items_are_found_in_any_case(spark):
    item = "When Anna Berg met Carl Dahl in Oslo they told Emil Falk and Greta Holm that Ivar Juhl had left Karin Lund for Malmo"
    texts = [f"{prose(20)} {copy} {prose(20)}" for copy in (item, item.upper(), item.lower(), item.title())] + [prose(60).upper()]
    items = spark.createDataFrame([(1, item), (2, prose(30))], "item_id bigint, text string")
    found = decontamination.contaminated(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in range(4)}


def test_wrapped_spans_are_all_neighbouring_lines_that_resemble_a_notice(spark):
    text = "Intro\nReleased\nunder the BSD\nLicense.\n\nAll rights\nreserved. ALL\nthat"
    docs = spark.createDataFrame([(1, text), (None, text), (3, "Released"), (4, "License\n")], "doc_id long, text string")
    near = spark.createDataFrame([(1, 2), (1, 5), (None, 6), (3, 0), (4, 0)], "key long, paragraph int")
    notices = [licences._notice_words(n) for family in licences.NOTICES.values() for n in family]
    lines, expected = text.split("\n"), set()
    for key, at in ((1, 2), (1, 5), (None, 6)):
        for first in range(max(0, at - 5), at + 1):
            for n in range(2, min(6, len(lines) - first) + 1):
                words = licences._notice_words(" ".join(lines[first : first + n]))
                if all(lines[first : first + n]) and max(len(words & notice) / len(notice) for notice in notices) >= 0.6:
                    listed = re.findall("[a-z]+", " ".join(lines[first : first + n]).lower())
                    expected.add((key, first, n, tuple(listed)))
    found = [(r.key, r.paragraph, r.lines, tuple(r.words)) for r in licences._wrapped(docs, near, "doc_id", "text").collect()]
    assert len(found) == len(expected) > 4 and set(found) == expected


def test_documents_around_a_common_line_are_told_apart_without_listing_every_window(spark, monkeypatch):
    line, long = prose(12)[:60], prose(60)[:240]
    texts = [prose(20) + (long if i % 3 else line) + prose(20) for i in range(40)]
    rows, keep = [], passages.Scratch.keep

    def counted(scratch, df, name):
        kept = keep(scratch, df, name)
        rows.append((name, kept.count()))
        return kept

    monkeypatch.setattr(passages.Scratch, "keep", counted)
    monkeypatch.setattr(passages, "CROWDED", 5)
    found = passages.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in found} == without_repeats(texts)
    crowded = max(n for name, n in rows if name == "compared")
    parts = [n for name, n in rows if name == "parts"]
    assert parts and max(parts) < 15 * crowded


def test_only_lines_that_may_be_notices_are_classified(spark, monkeypatch):
    notice = "Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file."
    docs = frame(spark, [f"{prose(20)}\n\n{notice}\n\n{prose(20)}", *[prose(40) for _ in range(60)]])
    plans, predict = [], licences.LicenceModel.predict

    def noted(model, paragraphs, *args):
        plans.append(paragraphs._jdf.queryExecution().optimizedPlan().toString())
        return predict(model, paragraphs, *args)

    monkeypatch.setattr(licences.LicenceModel, "predict", noted)
    found = licences.scan_licences(docs, licences.train_licence_model(docs)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(0, 2, "bsd")]
    # Both are read from stored steps, so that the model cannot run on lines dropped before.
    assert len(plans) == 2 and not any("Filter" in plan or "Generate" in plan for plan in plans)


def test_earlier_windows_equal_brute_force():
    made = random.Random(12)
    shared = bytes(made.choices(b"abc ", k=260))
    parts = [bytes(made.choices(b"ab", k=made.randrange(40))) + shared[made.randrange(90) : made.randrange(190, 260)] for _ in range(60)]
    parts += [parts[3], b"x" * 130, b"y" * 100]
    seen, expected = set(), []
    for part in parts:
        expected.append([])
        for i in range(len(part) - 99):
            expected[-1].append(part[i : i + 100] in seen)
            seen.add(part[i : i + 100])
    assert [list(found) for found in passages.earlier_windows(parts)] == expected


def test_licence_notices_are_found_and_prose_is_not(spark):
    notices = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    texts = [f"{prose(30)}\n{n}\n{prose(30)}" for n in notices] + [prose(40) for _ in range(60)] + [None, ""]
    docs = frame(spark, texts)
    found = licences.scan_licences(docs, licences.train_licence_model(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(0, 1, "apache"), (1, 1, "mit"), (2, 1, "cc")}


def test_wrapped_notices_and_reserved_rights_are_found(spark):
    source = "Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file."
    binary = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions\nare met:"
    )
    texts = [f"{prose(30)}\n\n{n}\n\n{prose(30)}" for n in (source, binary, "All rights reserved.")] + [prose(40) for _ in range(60)]
    docs = frame(spark, texts)
    found = licences.scan_licences(docs, licences.train_licence_model(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(0, 2, "bsd"), (1, 2, "bsd"), (2, 2, "reserved")}
    assert len(found) == 3


def test_round_trip_digests(spark):
    library = Tokenizer.from_file(TOKENIZER)
    rows = frame(spark, ODD).select("doc_id", bpe.round_trip(F.col("text"), TOKENIZER).alias("r")).select("doc_id", "r.*").collect()
    for row in rows:
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        want = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), back.encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *want]


def test_words_with_equal_checksums_stay_apart(spark):
    # Words of equal length whose CRC-32 agrees for every start value.
    rows = near_duplicates.near_duplicates(frame(spark, ["hxcmqurip", "oxexryexh"])).collect()
    assert {r.component_id for r in rows} == {0, 1}
