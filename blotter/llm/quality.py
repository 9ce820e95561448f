"""Quality rules as a ledger of failure bits.

Every document is measured once and every rule evaluated once; the ledger
stores the measurements and one bit per failed rule. A policy is a versioned
choice of rules, so applying another policy, or asking what a single rule
costs, is bit arithmetic over the ledger and never reads a text again.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blotter.llm.scratch import free_name, read_documents

SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

# Failure conditions over the measurements, in bit order. Append only: stored
# ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_capitals > n_letters",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
_NAMES = re.compile(rf"\b({'|'.join(MEASURES)})\b")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_phrases"))
WEB_TEXT = Policy("web_text", 1, tuple(RULES))

# Byte classes for one counting pass: 1 white space, 2 symbol, 3 capital, 4 small letter.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 1
_CLASS[list(SYMBOLS.encode())] = 2
_CLASS[ord("A") : ord("Z") + 1] = 3
_CLASS[ord("a") : ord("z") + 1] = 4


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    starts = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        covered[shift : shift + len(windows)] |= starts
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; zeros for a missing one."""
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode()
    words = data.split()  # splits bytes at exactly space and \t to \r
    lines = [line for line in data.split(b"\n") if line.strip()]
    _, spaces, symbols, capitals, small = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=5)
    return (
        len(words),
        len(text) - int(spaces),
        int(symbols),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        int(capitals + small),
        int(capitals),
    )


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")


def _failures(measures: str) -> Column:
    """One bit for each failed rule, from a struct of measurements."""
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        qualified = _NAMES.sub(rf"`{measures}`.\1", condition)
        bits = bits + F.when(F.expr(qualified), F.lit(1 << bit)).otherwise(F.lit(0))
    return bits


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and ``failures`` (a bit per rule).

    A null or empty text measures zero everywhere and fails ``few_words``.
    Repeated documents are judged alike; no document is left out.
    """
    return (
        docs.select(F.col(key).alias(key), _measured(F.col(text)).alias("m"))
        .withColumn("failures", _failures("m"))
        .select(key, "m.*", "failures")
    )


def passes(failures: Column, policy: Policy) -> Column:
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def keep_good_documents(docs: DataFrame, policy: Policy = WEB_TEXT, text: str = "text") -> DataFrame:
    """The documents that fail no rule of the policy, with their columns unchanged."""
    m = free_name(docs, "quality")
    return docs.withColumn(m, _measured(F.col(text))).where(passes(_failures(m), policy)).select(*docs.columns)


def policy_ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those only it rejects.

    The ledger shrinks to one row per combination of bits before rules are compared.
    """
    bits = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(
        F.count("*").alias("n")
    )
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules]
    )
    return (
        bits.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_only_by_it"),
        )
    )


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of all documents, judged by the base and the web text policy."""
    ledger = quality_ledger(read_documents(spark, tables_dir))
    base_failed = ~passes(F.col("failures"), BASE)
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & passes(F.col("failures"), WEB_TEXT)).alias("kept"),
        "failures",
    )
