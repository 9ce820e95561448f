"""Byte-level BPE: texts to token ids and back.

Reads a public tokenizer description (byte-level BPE in the ``tokenizer.json``
format) and applies its merges itself, in batched numpy rounds.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.llm.pair_merges import PairTable, merge_all
from blotter.llm.scratch import read_documents
from blotter.llm.words import WordIds

# How byte-level BPE splits text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Ids decoded at once, which bounds the memory a very long text needs.
DECODED = 1 << 18
# Texts encoded at once. Spark's batches are larger, and all their words and ids would be in memory together.
ENCODED = 1_000


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")" if self.specials else "(?!)")
        n = max([*vocabulary.values(), *self.specials.values()]) + 1
        self.table = PairTable(
            [vocabulary[a] for a, _ in pairs],
            [vocabulary[b] for _, b in pairs],
            range(len(pairs)),
            [vocabulary[a + b] for a, b in pairs],
            n,
        )
        byte_of = _printable_bytes()
        self._byte_ids = np.zeros(256, np.int32)
        for character, byte in byte_of.items():
            self._byte_ids[byte] = vocabulary[character]
        spelled = [b""] * n
        for token, i in vocabulary.items():
            spelled[i] = bytes(byte_of[c] for c in token)
        for token, i in self.specials.items():
            spelled[i] = token.encode()
        self._spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self._sizes = np.array([len(x) for x in spelled], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.words = WordIds(self._encode_words)

    def _pieces(self, word: str) -> list[str]:
        if not self._special.search(word):
            return SPLIT.findall(word)
        parts = self._special.split(word)
        return list(chain.from_iterable([p] if p in self.specials else SPLIT.findall(p) for p in parts))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self._pieces(w) for w in words]
        flat = list(chain.from_iterable(pieces))
        specials = [i for i, p in enumerate(flat) if p in self.specials]
        data = [p.encode() for p in flat]
        for i in specials:
            data[i] = b"\0"  # one symbol, set below
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        symbols = self._byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        symbols[(np.cumsum(lengths) - lengths)[specials]] = [self.specials[flat[i]] for i in specials]
        ids, lengths = merge_all(symbols, lengths, self.table)
        owner = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
        return ids, np.bincount(owner, lengths, len(words)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.words.encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        parts = []
        for part in (ids[i : i + DECODED] for i in range(0, len(ids), DECODED)):
            sizes = self._sizes[part]
            before = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self._starts[part] - before, sizes)
            parts.append(self._spelling[at].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """One tokenizer per Python worker and file."""
    return ByteBpe(path)


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), pa.array(ids, pa.int32()))


def encode_text(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column; a null text gives no ids. Special strings become their own ids."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_bpe(tokenizer)
        for texts in batches:
            for i in range(0, len(texts), ENCODED):
                yield id_lists(*bpe.encode([t or "" for t in texts.slice(i, ENCODED).to_pylist()]))
        bpe.words.forget()

    return encoded(text)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids; ids that split a character give replacement marks."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        bpe = load_bpe(tokenizer)
        return pa.array([bpe.decode(np.asarray(x.values)) if x.is_valid else "" for x in lists], pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text (null or empty: an empty list).

    Each row is encoded on its own, so repeated rows get equal ids; a column
    already named like the new one is replaced.
    """
    return docs.withColumn(ids, encode_text(F.col(text), tokenizer))


def ids_sha256(ids: np.ndarray) -> str:
    """Hash of ids written as little-endian unsigned 32-bit numbers."""
    return sha256(ids.astype("<u4").tobytes()).hexdigest()


ROUND_TRIP = StructType([
    StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())
])


def round_trip(text: Column, tokenizer: str) -> Column:
    """Number and hash of a text's ids, and hash of the text that they decode to.

    In one function, as Spark would encode a text again for each column that
    uses its ids.
    """

    @F.arrow_udf(ROUND_TRIP)
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_bpe(tokenizer)
        for texts in batches:
            ids, lengths = bpe.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum(lengths)
            own = [ids[end - n : end] for end, n in zip(ends.tolist(), lengths.tolist())]
            decoded = [sha256(bpe.decode(x).encode()).hexdigest() for x in own]
            columns = [pa.array(lengths, pa.int64()), pa.array(map(ids_sha256, own), pa.string()), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, ROUND_TRIP.names)
        bpe.words.forget()

    return checked(text)


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    tokenizer = tokenizer or default_tokenizer("byte_bpe_50k.json")
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return docs.select("doc_id", round_trip(F.col("text"), tokenizer).alias("r")).select("doc_id", "r.*")
