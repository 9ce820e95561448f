"""Token counts for sentence-piece BPE models.

A count needs no ids of its own kind: the characters of many words are merged
together as ragged arrays, and what survives is counted. A character outside
the vocabulary falls back to its UTF-8 bytes.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import default_tokenizer
from blotter.llm.pair_merges import PairTable, merge_all
from blotter.llm.scratch import read_documents
from blotter.llm.words import WordIds

SPACE = "▁"
LIMIT = 4096
_BEFORE_SPACE = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


def _split(text: str) -> list[str]:
    """Cut before every run of space marks."""
    if "\0" in text or SPACE * 2 in text:
        return _BEFORE_SPACE.split(text)
    return text.replace(SPACE, "\0" + SPACE).split("\0")


class PieceCounter:
    """Counts tokens as a sentence-piece BPE model with byte fallback does.

    Supports models without text normalization whose pieces hold space marks
    only at their start, which lets words be merged independently; any other
    model is refused.
    """

    def __init__(self, path: str):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        normal, byte = 1, 6
        scores = {p.piece: p.score for p in model.pieces if p.type == normal}
        spec = model.normalizer_spec
        if (
            model.trainer_spec.model_type != 2
            or not model.trainer_spec.byte_fallback
            or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not spec.add_dummy_prefix
            or any(p.type in (4, 5) for p in model.pieces)
            or sum(p.type == byte for p in model.pieces) != 256
            or any(_BEFORE_SPACE.search(p) for p in scores)
        ):
            raise ValueError(f"{path}: not a plain BPE model with byte fallback")

        # Every piece and every character inside one gets a symbol. A character
        # that is no piece itself counts as its bytes unless it is merged.
        symbols = {p: i for i, p in enumerate(dict.fromkeys([*scores, *"".join(scores)]))}
        self._width = np.array([1 if s in scores else len(s.encode()) for s in symbols] + [1, 2, 3, 4])
        self._unknown = len(symbols) - 1  # plus the number of bytes
        points = np.array(sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1))
        self._points, self._point_ids = points[:, 0], points[:, 1]
        rank = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [
            (symbols[p[:k]], symbols[p[k:]], rank[scores[p]], symbols[p])
            for p in scores
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        ]
        self._table = PairTable(*zip(*pairs), len(self._width))
        self._words = WordIds(self._merge_words, _split, _BEFORE_SPACE)

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self._points, points), len(self._points) - 1)
        n_bytes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.where(self._points[at] == points, self._point_ids[at], self._unknown + n_bytes)
        lengths = np.array([len(w) for w in words], np.int64)
        merged, left = merge_all(ids.astype(np.int32), lengths, self._table)
        owner = np.repeat(np.arange(len(words)), left)
        counts = np.bincount(owner, self._width[merged], len(words)).astype(np.int64)
        # Only the counts matter: one placeholder for each surviving token.
        return np.zeros(counts.sum(), np.int32), counts

    def counts(self, texts: list[str]) -> np.ndarray:
        return self._words.counts([SPACE + t.replace(" ", SPACE) if t else "" for t in texts])


@lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(text: Column, model: str) -> Column:
    """Number of tokens of a text column (null or empty: 0)."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(load_counter(model).counts([t or "" for t in texts.to_pylist()]), pa.int64())

    return counted(text)


def count_document_tokens(docs: DataFrame, model: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of every whole text; a column of that name is replaced."""
    return docs.withColumn(name, count_tokens(F.col(text), model))


def run_token_counts(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    docs = read_documents(spark, tables_dir).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_document_tokens(docs, model or default_tokenizer("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
