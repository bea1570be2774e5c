"""Phrases whose words stand together more often than apart, per language.

Mining follows the partitioning scheme of Savasere, Omiecinski and Navathe.  The texts are dealt to ``SHARDS``
shards.  A phrase that is frequent in all texts reaches its share of the support in at least one shard, so each
shard is mined completely at that lower support: first for words and pairs, then for longer phrases, all of
whose pairs were frequent somewhere.  All phrases found in any shard are then counted in all texts.  A shard
spans many tasks and is counted by a shuffle, so its size is not limited by a task's memory.

Tasks learn what was found as a bit map of fixed size.  Where two phrases share a bit, one more phrase is counted
for nothing; none is lost, and the last count goes by the phrases themselves (by their 64-bit keys within a task).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm import words
from ridegrid.llm.tables import read_table, stored

SHARDS = 4
LONGEST = 4
#: Phrases that a task holds before it hands their counts on, and rows that it hands on together.
HELD = 2_000_000
NAMED = 150_000
ROWS = 50_000
#: Texts that are searched together.
TEXTS = 2000
MOST_BITS = 1 << 28

PIECE_ENDS = words.byte_table(b".,;:!?\n\x0b\x0c\r")
SEPARATORS = PIECE_ENDS | words.byte_table(b" \t")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
LETTER_VALUES = words.VALUES[LOWER]


class KeySet:
    """Keys as bits of a map; may also hold keys that were never added."""

    def __init__(self, slots: np.ndarray, bits: np.ndarray, size: int):
        self.size = np.uint64(size - 1)
        self.bits = np.zeros(size // 64, np.int64)
        self.bits[slots] = bits
        self.bits = self.bits.view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & self.size
        return (self.bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Keys of a stored table; the driver receives the map only, which has a fixed largest size."""
        size = 1 << min(MOST_BITS.bit_length() - 1, max(20, (16 * keys.count()).bit_length()))
        slot = F.col("key").bitwiseAND(F.lit(size - 1))
        found = keys.groupBy(F.shiftright(slot, 6).alias("slot")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast((key & {size - 1}L) & 63 as int))")).alias("bits")).toArrow()
        return cls(found["slot"].to_numpy(), found["bits"].to_numpy(), size)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, np.ndarray]]:
    """Language, its hash, and a block of text bytes."""
    for part in (batch.slice(row, TEXTS) for batch in batches for row in range(0, len(batch), TEXTS)):
        for lang in pc.unique(part["lang"]).to_pylist():
            data = words.joined(part["text"].filter(pc.equal(part["lang"], lang)))
            name = np.frombuffer(lang.encode() or b"\0", np.uint8)
            seed = words.mixed((words.VALUES[name] * words.powers(len(name))).sum(keepdims=True))[0]
            for block in words.blocks(data, PIECE_ENDS):
                yield lang, seed, block


def phrase_keys(found: words.Words, block: np.ndarray, seed: np.uint64) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length: keys of the phrases that start at each word, and whether each lies within a piece."""
    pieces = np.cumsum(PIECE_ENDS[block], dtype=np.int32)[found.starts]
    keys = words.mixed(found.hashes * np.uint64(words.BASE) + seed)
    out = [(keys, np.ones(len(keys), bool))]
    for more in range(1, LONGEST):
        keys = words.mixed(keys[:-1] * np.uint64(words.BASE) + found.hashes[more:])
        out.append((keys, pieces[:len(keys)] == pieces[more:]))
    return out


def frequent_in_a_shard(texts: DataFrame, lengths: tuple[int, ...], support: int, known: KeySet | None = None) -> DataFrame:
    """Keys of the phrases of these lengths that reach their share of the support in some shard.

    With ``known``, only phrases are counted whose pairs are all in it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = TaskContext.get().partitionId() % SHARDS, [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            for row in range(0, len(keys), ROWS):
                some = pa.array(keys[row:row + ROWS].view(np.int64))
                yield pa.RecordBatch.from_pydict({"shard": pa.array(np.full(len(some), shard, np.int32)), "key": some,
                                                  "found": pa.array(counts[row:row + ROWS])})

        for _, seed, block in by_language(batches):
            phrases = phrase_keys(words.find_words(block, SEPARATORS, LETTER_VALUES), block, seed)
            pairs = shared.value.has(phrases[1][0]) if shared.value else None
            for length in lengths:
                keys, whole = phrases[length - 1]
                if pairs is not None:
                    whole = whole.copy()
                    for i in range(length - 1):
                        whole &= pairs[i:i + len(keys)]
                held.append(keys[whole])
                size += len(held[-1])
            if size >= HELD:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    least = -(-support // SHARDS)
    counts = texts.mapInArrow(mine, "shard int, key long, found long").groupBy("shard", "key").agg(
        F.sum("found").alias("found"))
    return stored(counts.where(F.col("found") >= least).select("key").distinct(), "shard-phrases")


def count_phrases(texts: DataFrame, known: KeySet) -> DataFrame:
    """``lang, words, phrase, found`` for every phrase in ``known``, and all words of a language under ``words`` 0."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, totals = {}, [], {}

        def counted() -> Iterator[pa.RecordBatch]:
            keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([c for _, c in held]))
            rows = [(*names[key], found) for key, found in zip(keys.tolist(), sums.astype(np.int64).tolist())]
            rows += [(lang, 0, b"", found) for lang, found in totals.items()]
            for row in range(0, len(rows), ROWS):
                langs, lengths, phrases, found = zip(*rows[row:row + ROWS])
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(langs), "words": pa.array(lengths, pa.int32()),
                    "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "found": pa.array(found)})

        for lang, seed, block in by_language(batches):
            found = words.find_words(block, SEPARATORS, LETTER_VALUES)
            totals[lang] = totals.get(lang, 0) + len(found.starts)
            text, starts, ends = LOWER[block].tobytes(), found.starts, found.ends
            for length, (keys, whole) in enumerate(phrase_keys(found, block, seed), 1):
                places = np.flatnonzero(whole & shared.value.has(keys))
                some, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
                held.append((some, counts))
                first = places[first]
                for key, at in zip(some.tolist(), first.tolist(), strict=True):
                    if key not in names:
                        names[key] = lang, length, b" ".join(
                            [text[starts[i]:ends[i]] for i in range(at, at + length)])
            if len(names) >= NAMED or sum(len(k) for k, _ in held) >= HELD:
                yield from counted()
                names, held, totals = {}, [], {}
        if held:
            yield from counted()

    return texts.mapInArrow(count, "lang string, words int, phrase string, found long").groupBy(
        "lang", "words", "phrase").agg(F.sum("found").alias("found"))


def part(first: str, count: str) -> F.Column:
    """``count`` words of the array ``parts`` from number ``first`` (from 1) on, as text."""
    return F.expr(f"array_join(slice(parts, {first}, {count}), ' ')")


def find_phrases(documents: DataFrame, support: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` has ``text`` and ``lang``.  Phrases have two to four words within a piece between punctuation
    marks and occur at least ``support`` times (``a``).  A phrase is cut in two where its parts hold together
    least; ``l`` and ``r`` count the parts, and the score is two million times ``a`` over their sum.  Phrases go
    that have ``covered`` per cent of their occurrences or more inside one longer phrase.  ``n`` counts the
    language's words.  A null text is empty and a null language is ``und``; without texts there are no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    short = frequent_in_a_shard(texts, (1, 2), support)
    long = frequent_in_a_shard(texts, (3, 4), support, KeySet.of(short))
    counts = count_phrases(texts, KeySet.of(short.union(long)))
    counts = stored(counts.where((F.col("found") >= support) | (F.col("words") == 0)), "phrase-counts")
    sizes = counts.where("words = 0").select("lang", F.col("found").alias("n"))
    phrases = counts.where("words > 1").select(
        "lang", "words", "phrase", F.col("found").alias("a"), F.split("phrase", " ").alias("parts"))

    inner = phrases.where("words > 2").select(
        "lang", "parts", "words", "a", F.explode(F.expr("sequence(2, words - 1)")).alias("length")).select(
        "lang", "parts", "length", "a", F.explode(F.expr("sequence(1, words - length + 1)")).alias("first"))
    outer = inner.groupBy("lang", part("first", "length").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(outer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))

    parts = counts.where("words > 0").select("lang", "phrase", "found")
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("before"), part("k + 1", "words - k").alias("behind"))
    cuts = (cuts.join(parts.toDF("lang", "before", "l"), ["lang", "before"])
            .join(parts.toDF("lang", "behind", "r"), ["lang", "behind"])
            .withColumn("score", F.expr("cast(a as decimal(19, 0)) * 2000000 div (l + r)")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each language are found in groups first, so that no task sorts all phrases of one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = weakest.withColumn("part_rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    best = best.where(F.col("part_rank") <= most).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def list_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return find_phrases(read_table(spark, data_dir, "documents"))
