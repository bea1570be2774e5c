"""Byte-pair encoding and decoding with a given byte-level vocabulary.

Texts are split into words by the vocabulary's pattern.  The symbols of all words that are new to a worker
lie in one flat array; each round finds the lowest-ranked pair of every word by binary search over the
sorted pair keys, merges it wherever it occurs in the word, and drops the words that have no pair left.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.slices import Remembered, text_slices
from ridegrid.llm.tables import read_table

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """Byte by the character that stands for it in vocabulary files.

    Printable characters of Latin-1 stand for themselves, the other bytes follow from code point 256.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one vocabulary; workers keep the words that they have encoded."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.pieces[number] = token.encode()
        self.base = len(self.pieces)
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocabulary[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.known = Remembered()

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def pair_ranks(self, symbols: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; none at the end of a word."""
        ranks = np.full(len(symbols), NO_PAIR)
        keys = symbols[:-1] * self.base + symbols[1:]
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = (self.keys[places] == keys) & (owners[:-1] == owners[1:])
        ranks[:-1][found] = self.ranks[places[found]]
        return ranks

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        symbols = self.first[np.frombuffer(b"".join(data), np.uint8)]
        owners = np.repeat(np.arange(len(data)), [len(d) for d in data])
        finished = []
        while len(symbols):
            ranks = self.pair_ranks(symbols, owners)
            starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(symbols)]))
            open_words = lowest != NO_PAIR
            finished.append((owners[~open_words], symbols[~open_words]))
            symbols, owners, ranks, lowest = (x[open_words] for x in (symbols, owners, ranks, lowest))
            hits = np.flatnonzero(ranks == lowest)
            if not len(hits):
                break
            # In a run such as "aaa" the pairs overlap: the first, third, ... are merged.
            run_starts = np.r_[True, np.diff(hits) != 1]
            offset = hits - np.maximum.accumulate(np.where(run_starts, hits, 0))
            hits = hits[offset % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, owners = symbols[keep], owners[keep]
        if not finished:
            return [b""] * len(words)
        owners, symbols = (np.concatenate(x) for x in zip(*finished, strict=True))
        order = np.argsort(owners, kind="stable")
        flat = symbols[order].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owners, minlength=len(words)))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def split(self, text: str) -> list[str]:
        """Words of a text; special tokens stand alone, and patterns do not reach across them."""
        if not any(token in text for token in self.special):
            return WORDS.findall(text)
        parts = regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
        return [w for part in parts for w in ([part] if part in self.special else WORDS.findall(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; null counts as empty."""
        split = [self.split(text or "") for text in texts]
        words = set().union(*split)
        self.known.add_missing(words, lambda new: self.encode_words([w if w not in self.special else "" for w in new]))
        for token in words.intersection(self.special):
            self.known[token] = np.uint32(self.special[token]).astype("<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Text of an id sequence; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, text: Column, path: str) -> Column:
    """Struct with the number of ids and digests of the ids and of the text decoded from them."""
    shared = spark.sparkContext.broadcast(BytePairs.from_file(path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        pairs, rows = shared.value, []
        for part in text_slices(texts):
            for ids in pairs.encode(part):
                decoded = pairs.decode(ids).encode("utf-8", "surrogatepass")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def id_lists(pairs: BytePairs, texts: pa.Array) -> pa.Array:
    """Ids of each text; only a slice of the texts is held as Python strings, and no text's ids as an object."""
    flat, lengths = bytearray(), [0]
    for part in text_slices(text.as_py() for text in texts):
        for found in pairs.encode(part):
            flat += found
            lengths.append(len(found) // 4)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.frombuffer(flat, "<i4")))


def token_ids(spark: SparkSession, text: Column, path: str) -> Column:
    """Ids of each text as an array; null counts as empty."""
    shared = spark.sparkContext.broadcast(BytePairs.from_file(path))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return id_lists(shared.value, texts)

    return ids(text)


def decoded(spark: SparkSession, ids: Column, path: str) -> Column:
    """Text of each array of ids; null stays null."""
    shared = spark.sparkContext.broadcast(BytePairs.from_file(path))

    @F.pandas_udf("string")
    def texts(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else shared.value.decode(np.asarray(x, "<u4").tobytes()) for x in arrays],
                         dtype=object)

    return texts(ids)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    documents = read_table(spark, data_dir, "documents")
    found = token_digests(spark, F.col("text"), vocabulary_path())
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def tokenize_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, token_ids``: what training reads."""
    ids = token_ids(spark, F.col("text"), vocabulary_path())
    return documents.select("doc_id", "source", ids.alias("token_ids")).select(
        "doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")
