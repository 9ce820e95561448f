"""Licence notices in documents, found by a trained paragraph classifier.

Logistic regression over hashed word n-grams names the licence family of every
paragraph. It learns from notices of each family with words left out or swapped
for surrounding text, and from paragraphs of the corpus as the unknown class.
The probability it must reach is calibrated on held-out paragraphs, and a
prediction only counts if the paragraph really resembles a notice of the
family. Neighbouring lines are classified together as well as one by one, as
notices are often wrapped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.scratch import Scratch, read_documents

# Usual short notices of each licence family, without version numbers.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version",
        "This project is released under the Apache License",
        "Licensed under the Apache License, Version (the License); you may not use this file except in compliance with the License.",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "cc": (
        "Licensed under CC BY",
        "Licensed under CC BY-SA",
        "Licensed under CC BY-NC",
        "This work is licensed under a Creative Commons Attribution International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU Lesser General Public License",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Licensed under the Mozilla Public License, version",
    ),
    "reserved": ("All rights reserved.",),
}
FAMILIES = ("unknown", *NOTICES)

FEATURES = 1 << 14
VARIANTS = 60  # training paragraphs made from each notice
BACKGROUND = 4_000  # corpus paragraphs in the training sample, chosen by hash
FALSE_ALARMS = 0.001  # of held-out background paragraphs
RESEMBLANCE = 0.6
WRAPPED = 6  # lines a notice may be wrapped over


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f, n) for f, notices in NOTICES.items() for n in notices], "family string, notice string")


def _paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    lines = docs.select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "content"))
    return lines.where(F.length(F.trim("content")) > 0)


@dataclass
class LicenceModel:
    model: PipelineModel
    threshold: float

    def predict(self, paragraphs: DataFrame, words: str = "words") -> DataFrame:
        """Adds ``family`` and ``probability``; below the threshold the family is unknown."""
        scored = self.model.transform(paragraphs.withColumn("grams", _grams(F.col(words))))
        scores = F.slice(vector_to_array("scores"), 2, len(NOTICES))
        scored = scored.withColumn("known", scores).drop("grams", "features", "raw", "scores", "label_")
        best = F.array_max("known")
        names = F.array(*[F.lit(f) for f in NOTICES])
        family = F.when(best >= self.threshold, F.get(names, F.array_position("known", best).cast("int") - 1))
        return scored.select(
            *[c for c in paragraphs.columns], F.coalesce(family, F.lit("unknown")).alias("family"), best.alias("probability")
        )


def train_licence_model(docs: DataFrame, key: str = "doc_id", text: str = "text") -> LicenceModel:
    """Fit on notices and on a bounded sample of the corpus, and calibrate the unknown class.

    Paragraphs that resemble a notice are left out of the unknown class. With an
    empty corpus only the notices teach, and the threshold is one half.
    """
    spark = docs.sparkSession
    # As many documents as paragraphs are wanted, drawn by hash, whatever the size of the corpus.
    share = F.lit(int(min(1.0, BACKGROUND / max(1, docs.count())) * 1_000_000))
    drawn = docs.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share)
    background = _paragraphs(drawn, key, text).select("content").orderBy(F.xxhash64("content")).limit(BACKGROUND)
    background = background.withColumn("words", _words(F.col("content")))
    background = _resemblance(background, None).where(F.col("resemblance") < RESEMBLANCE).select("content", "words")
    background = Scratch(spark, "licences").keep(background.withColumn("family", F.lit("unknown")), "background")

    # Variants of a notice lose about a seventh of their words.
    notices = _notices(spark).select("family", "notice", F.explode(F.sequence(F.lit(1), F.lit(VARIANTS))).alias("v"))
    kept = F.filter(_words(F.col("notice")), lambda w, i: F.pmod(F.xxhash64(w, i, "v"), F.lit(7)) > 0)
    known = notices.select(F.col("notice").alias("content"), kept.alias("words"), "family")
    number = F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), F.col("family")) - 1
    rows = known.unionByName(background).select("words", "content", number.cast("double").alias("label_"))
    rows = rows.withColumn("grams", _grams(F.col("words")))
    held_out = F.pmod(F.xxhash64("content", "words"), F.lit(5)) == 0

    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(
        labelCol="label_", family="multinomial", regParam=1e-3, maxIter=40, rawPredictionCol="raw", probabilityCol="scores", predictionCol="label_guess"
    )
    fitted = regression.fit(hashing.transform(rows.where(~held_out)))
    model = PipelineModel([hashing, fitted])
    unknown = model.transform(rows.where(held_out & (F.col("label_") == 0)))
    alarms = unknown.select(F.array_max(F.slice(vector_to_array("scores"), 2, len(NOTICES))).alias("p"))
    limit = alarms.select(F.percentile("p", F.lit(1 - FALSE_ALARMS))).first()[0]
    return LicenceModel(model, max(0.5, limit or 0.0))


def _notice_words(notice: str) -> set[str]:
    return set("".join(c if c.isalpha() else " " for c in notice.lower()).split())


_COMMON = set("a and any are be by can except for in is it may not of or that the this to under use with without you".split())


def _telling_words() -> list[str]:
    """Words of which every text that resembles a notice has at least one.

    Such a text holds 60 % of the notice's words, so it cannot miss all of some
    of them once these are more than 40 %. The choice leaves out common words.
    """
    telling = set()
    for notices in NOTICES.values():
        for words in map(_notice_words, notices):
            telling |= set(sorted(words, key=lambda w: (w in _COMMON, -len(w), w))[: int((1 - RESEMBLANCE) * len(words)) + 1])
    return sorted(telling)


def _wrapped(docs: DataFrame, near: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``paragraph``, ``lines`` and ``words`` of every two to six neighbouring lines without a blank one.

    Only lines around those in ``near`` (key, paragraph) are put together.
    """
    at = near.groupBy(F.col("key").alias("_key")).agg(F.collect_set("paragraph").alias("at"))
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(at, F.expr("key <=> _key"))
    # Notices have few different words: lines are split once, and spans are compared by these words alone.
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for notices in NOTICES.values() for n in notices for w in _notice_words(n)})])
    docs = docs.select("key", "at", F.split("text", "\n").alias("all"))
    known = F.transform("all", lambda line: F.struct(line.alias("line"), F.array_intersect(_words(line), vocabulary).alias("known")))
    docs = docs.select("key", "at", F.explode(F.array(known)).alias("all"))  # so that it is made once, not at every use
    before = F.array_distinct(F.flatten(F.transform("at", lambda p: F.sequence(F.greatest(F.lit(0), p - WRAPPED + 1), p))))
    near = F.transform(before, lambda p: F.struct(p.alias("paragraph"), F.slice("all", p + 1, WRAPPED).alias("near")))
    near = docs.select("key", F.inline(near)).where(F.size("near") > 1)

    def span(lines: Column) -> Column:
        return F.struct(lines.alias("lines"), F.array_distinct(F.flatten(F.slice("near.known", F.lit(1), lines))).alias("words"))

    spans = near.select("key", "paragraph", "near", F.inline(F.transform(F.sequence(F.lit(2), F.size("near")), span)))
    lines = F.slice("near.line", F.lit(1), F.col("lines"))
    spans = _resemblance(spans.where(F.forall(lines, lambda line: F.length(F.trim(line)) > 0)), None)
    spans = spans.where(F.col("resemblance") >= RESEMBLANCE)
    return spans.select("key", "paragraph", "lines", _words(F.array_join(lines, " ")).alias("words"))


def _without_overlaps(found: DataFrame) -> DataFrame:
    """Of the wrapped notices of a family that share lines, the most complete and shortest one."""
    order = F.struct((-F.col("resemblance")).alias("less"), "lines", "paragraph", "probability", "resemblance")
    grouped = found.groupBy("key", "family").agg(F.sort_array(F.collect_set(order)).alias("found"))

    def add(chosen: Column, x: Column) -> Column:
        meets = F.exists(chosen, lambda y: (y.paragraph < x.paragraph + x.lines) & (x.paragraph < y.paragraph + y.lines))
        return F.when(meets, chosen).otherwise(F.concat(chosen, F.array(x)))

    chosen = F.aggregate("found", F.slice("found", 1, 0), add)
    return grouped.select("key", "family", F.inline(chosen)).drop("less")


def _resemblance(paragraphs: DataFrame, family: str | None) -> DataFrame:
    """Adds the largest share of a notice's words (of its family, if given) that the paragraph holds."""
    shares = []
    for name, notices in NOTICES.items():
        for notice in notices:
            words = _notice_words(notice)
            array = F.array(*[F.lit(w) for w in sorted(words)])
            share = F.size(F.array_intersect("words", array)) / len(words)
            shares.append(F.when(F.col(family) == name, share).otherwise(0.0) if family else share)
    return paragraphs.withColumn("resemblance", F.greatest(*shares))


def scan_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``paragraph`` (line number from 0), ``family``, ``probability`` and ``resemblance`` of every notice.

    A notice wrapped over lines has the number of its first line, and is only
    reported if none of its lines is a notice of the family alone. Null and empty texts have none; repeated rows are reported as often as they occur.
    """
    paragraphs = _paragraphs(docs, key, text).select("key", "paragraph", _words(F.col("content")).alias("words"))
    scratch = Scratch(docs.sparkSession, "licences")

    def notices(paragraphs: DataFrame) -> DataFrame:
        predicted = model.predict(paragraphs).where("family != 'unknown'")
        return _resemblance(predicted, "family").where(F.col("resemblance") >= RESEMBLANCE).drop("words")

    # A text that resembles no notice is never reported, so only lines with a telling word go on.
    telling = F.array(*[F.lit(w) for w in _telling_words()])
    near = scratch.keep(paragraphs.where(F.arrays_overlap("words", telling)), "near")
    single = scratch.keep(notices(near), "single")
    # Stored first, as Spark would otherwise classify every span of lines before it drops those that resemble no notice.
    wrapped = notices(scratch.keep(_wrapped(docs, near, key, text), "wrapped")).alias("w")
    alone = single.select("key", "family", "paragraph").alias("s")
    inside = F.expr("s.key <=> w.key and s.family = w.family and s.paragraph >= w.paragraph and s.paragraph < w.paragraph + w.lines")
    wrapped = _without_overlaps(wrapped.join(alone, inside, "left_anti"))
    columns = [F.col("key").alias(key), "paragraph", "family", "probability", "resemblance"]
    return single.select(*columns).unionByName(wrapped.select(*columns))


def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with a model trained on them."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return scan_licences(docs, train_licence_model(docs))
