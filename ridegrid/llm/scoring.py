"""Language-model scores of texts by a weighted backoff automaton.

The model predicts a text byte by byte: its words in lower case (A-Z), one space between them, and an end.
States are contexts of up to four symbols.  A state has an arc for each symbol that followed it in training;
for any other symbol a failure arc leads to the next shorter context, at the cost of its backoff weight
(Witten-Bell smoothing).  What a state inherits over failure arcs is filled in when the automaton is built, so
that scoring is a single pass that carries a state and adds up log-probabilities.  Counts cover the whole
corpus.  The automaton that all tasks hold has its most frequent contexts up to a fixed number; what follows any
other context is looked up in the stored counts by a join, so scores are those of all contexts.

Beside the model, texts get a unigram score with add-one smoothing over the words of the whole corpus.
Counts of the most frequent words are sent to all tasks; the other words are joined with their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.language import held_out
from ridegrid.llm.slices import text_slices
from ridegrid.llm.tables import read_table, stored

SYMBOLS = 257
END = 256
#: Longest context, and the most contexts that every task holds; the others are looked up by a join.
CONTEXT = 4
MOST_CONTEXTS = 40_000
#: Words whose counts every task holds; rarer words are looked up by a join.
FREQUENT_WORDS = 200_000
#: Texts are read side by side in strips of this many symbols.
STRIP = 1024
#: Stands for the end of a text among the words; no word is empty.
END_WORD = ""


def text_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, A-Z in lower case; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def symbols(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, each closed by an end, and the position after each text."""
    parts = [b" ".join(w) for w in words]
    ends = np.cumsum([len(p) + 1 for p in parts])
    stream = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64)
    stream[ends - 1] = END
    return stream, ends


def sequences(stream: np.ndarray, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Number of each symbol, or of those at some places, with its context; nothing reaches back across an end."""
    codes, last, power = stream[places].copy(), None, 1
    for back in range(1, CONTEXT + 1):
        earlier = np.r_[np.full(min(back, len(stream)), END), stream[:-back]][places]
        last = earlier if last is None else np.where(last == END, END, earlier)
        power *= SYMBOLS
        codes += last * power
    return codes


def context_counts(texts: DataFrame) -> DataFrame:
    """``length, context, symbol, n``: how often each symbol follows each context of each length."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                codes, totals = np.unique(sequences(symbols([text_words(t) for t in part])[0]), return_counts=True)
                yield pd.DataFrame({"code": codes, "n": totals})

    counted = texts.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    context = F.floor(F.col("code") / SYMBOLS)
    lengths = F.explode(F.array(*(F.struct(F.lit(k).alias("length"), F.pmod(context, F.lit(SYMBOLS ** k)).alias("context"))
                                  for k in range(CONTEXT + 1))))
    return (counted.select(lengths.alias("c"), F.pmod("code", F.lit(SYMBOLS)).alias("symbol"), "n")
            .groupBy("c.length", "c.context", "symbol").agg(F.sum("n").alias("n")))


def kept_contexts(counts: DataFrame) -> pd.DataFrame:
    """Rows of the most frequent contexts: a context is never more frequent than its shorter ones."""
    totals = counts.groupBy(F.col("length").alias("of_length"), F.col("context").alias("of_context")).agg(
        F.sum("n").alias("total"))
    least = frequency_level(totals, "total", MOST_CONTEXTS)
    kept = totals.where((level_of("total") >= least) | (F.col("of_length") == 0))
    return counts.join(kept, (F.col("length") == F.col("of_length")) & (F.col("context") == F.col("of_context"))
                       ).select("length", "context", "symbol", "n").toPandas()


class BackoffAutomaton:
    """Arc weights and following states of all contexts, from counts of ``length, context, symbol, n``."""

    def __init__(self, counts: pd.DataFrame):
        keys = counts["length"].to_numpy(np.int64) * SYMBOLS ** CONTEXT + counts["context"].to_numpy(np.int64)
        self.keys = np.union1d(keys, [0])
        lengths, contexts = np.divmod(self.keys, SYMBOLS ** CONTEXT)
        table = np.zeros((len(self.keys), SYMBOLS))
        table[np.searchsorted(self.keys, keys), counts["symbol"].to_numpy(np.int64)] = counts["n"]
        following = np.zeros((len(self.keys), SYMBOLS), np.int32)
        for length in range(CONTEXT + 1):
            states = np.flatnonzero(lengths == length)
            shorter = self.find(length - 1, contexts[states] % SYMBOLS ** max(length - 1, 0))
            seen, total = (table[states] > 0).sum(1, keepdims=True), table[states].sum(1, keepdims=True)
            backoff = np.where(total > 0, seen / np.maximum(seen + total, 1), 1.0)
            inherited = table[shorter] if length else np.full((1, SYMBOLS), 1 / SYMBOLS)
            table[states] = table[states] / np.maximum(seen + total, 1) + backoff * inherited
            if length:
                following[states] = following[shorter]
            if length < CONTEXT:
                longer = np.flatnonzero(lengths == length + 1)
                before, symbol = np.divmod(contexts[longer], SYMBOLS)
                following[self.find(length, before), symbol] = longer
        start = SYMBOLS ** CONTEXT - 1
        following[:, END] = self.find(CONTEXT, np.array([start]))[0]
        self.weights = np.log10(table).astype(np.float32).ravel()
        self.following = following.ravel()
        # Every symbol has one context of each length, so equal sums mean that no context is missing.
        longest, none = (counts["n"][counts["length"] == length].sum() for length in (CONTEXT, 0))
        self.cut_short = (lengths < CONTEXT) & (longest < none)

    def find(self, length: int, contexts: np.ndarray) -> np.ndarray:
        """States of contexts of one length; the empty context for those that are not kept."""
        wanted = max(length, 0) * SYMBOLS ** CONTEXT + contexts
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[places] == wanted, places, 0)

    def open_steps(self, codes: np.ndarray) -> pd.DataFrame:
        """``code, base, length, context, symbol``: the contexts of ``sequences`` that are longer than those kept.

        ``base`` is the symbol's probability after the longest context that is kept.
        """
        contexts, symbol = np.divmod(codes, SYMBOLS)
        states, longest = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        for length in range(1, CONTEXT + 1):
            found = self.find(length, contexts % SYMBOLS ** length)
            states, longest = np.where(found > 0, found, states), np.where(found > 0, length, longest)
        base = 10.0 ** self.weights[states * SYMBOLS + symbol].astype(np.float64)
        return pd.concat([pd.DataFrame({"code": codes, "base": base, "length": length,
                                        "context": contexts % SYMBOLS ** length, "symbol": symbol})[longest < length]
                          for length in range(1, CONTEXT + 1)])

    def scores(self, stream: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log10 probability of each text of a symbol stream, and its ``sequences`` whose context is not kept."""
        width = -(-len(stream) // STRIP)
        strips = np.full(width * STRIP, END)
        strips[:len(stream)] = stream
        strips = np.ascontiguousarray(strips.reshape(width, STRIP).T)
        # A state depends on the last few symbols only: each strip starts from the end of the one before.
        states = np.zeros(width, np.int64)
        for step in range(-CONTEXT, 0):
            states = self.following[states * SYMBOLS + np.r_[END, strips[step, :-1]]].astype(np.int64)
        found, short = np.empty((STRIP, width), np.float32), np.empty((STRIP, width), bool)
        for step in range(STRIP):
            arcs = states * SYMBOLS + strips[step]
            found[step], short[step] = self.weights[arcs], self.cut_short[states]
            states = self.following[arcs].astype(np.int64)
        flat = found.T.ravel()[:len(stream)].astype(np.float64)
        places = np.flatnonzero(short.T.ravel()[:len(stream)])
        codes = sequences(stream, places) if len(places) else places
        return np.add.reduceat(flat, np.r_[0, ends[:-1]]), np.split(codes, np.searchsorted(places, ends[:-1]))


def gains(codes: DataFrame, counts: DataFrame, shared: Broadcast) -> DataFrame:
    """``code, gain``: what the contexts that no task holds add to the log10 probability of a symbol."""

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.value[0].open_steps(batch["code"].to_numpy(np.int64))

    contexts = counts.groupBy(F.col("length").alias("of_length"), F.col("context").alias("of_context")).agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("symbol", "n"))).alias("arcs"))
    seen = F.struct("length", F.coalesce(F.col("arcs")[F.col("symbol")], F.lit(0)).alias("n"),
                    F.size("arcs").alias("symbols"), "total")
    # From the shortest context to the longest, each leaves to the one before what it has not seen.
    return (codes.mapInPandas(steps, "code long, base double, length int, context long, symbol long")
            .join(contexts, (F.col("length") == F.col("of_length")) & (F.col("context") == F.col("of_context")))
            .groupBy("code").agg(F.first("base").alias("base"), F.array_sort(F.collect_list(seen)).alias("seen"))
            .select("code", (F.log10(F.aggregate("seen", F.col("base"), lambda p, s: (s["n"] + s["symbols"] * p)
                                                 / (s["symbols"] + s["total"]))) - F.log10("base")).alias("gain")))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; each text also counts as one end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"], 16_000_000):
                found = Counter()
                for text in part:
                    found.update(text_words(text))
                words = [w.decode("utf-8", "surrogatepass") for w in found]
                yield pd.DataFrame({"word": [*words, END_WORD], "n": [*found.values(), len(part)]})

    return texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def level_of(count: str) -> Column:
    return F.floor(F.log2(count) * 8)


def frequency_level(counts: DataFrame, count: str, most: int) -> float:
    """The lowest level from which at most ``most`` rows are as frequent.

    Levels grow with the logarithm of the count: there are a few hundred for corpora of any size.
    """
    levels = sorted(counts.groupBy(level_of(count).alias("level")).count().collect(), reverse=True)
    least, total = float("inf"), 0
    for row in levels:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return least


def frequent(counts: DataFrame) -> dict[bytes, int]:
    """Counts of the most frequent words, at most FREQUENT_WORDS of them, and of the end."""
    least = frequency_level(counts, "n", FREQUENT_WORDS)
    rows = counts.where((level_of("n") >= least) | (F.col("word") == END_WORD)).collect()
    return {r["word"].encode("utf-8", "surrogatepass"): r["n"] for r in rows}


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``doc_id, text``.

    ``training`` has the texts to learn from; null and empty texts consist of an end only.  Without any
    training text no token is known and the model takes all symbols as equally likely.
    """
    spark = documents.sparkSession
    counts = stored(word_counts(training), "word-counts")
    size, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    followers = stored(context_counts(training), "context-counts")
    model = BackoffAutomaton(kept_contexts(followers))
    shared = spark.sparkContext.broadcast((model, frequent(counts)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, known = shared.value
        logs = {word: float(np.log10(n + 1)) for word, n in known.items()}
        for batch in batches:
            done = 0
            for part in text_slices(batch["text"]):
                words = [text_words(t) for t in part]
                rows = []
                for found in words:
                    weights = [logs[w] for w in found if w in logs]
                    if END_WORD.encode() in logs:
                        weights.append(logs[END_WORD.encode()])
                    rare = [w.decode("utf-8", "surrogatepass") for w in found if w not in logs]
                    rows.append((len(found) + 1, len(weights), sum(weights), rare))
                out = pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "frequent_score", "rare"])
                out["doc_id"] = batch["doc_id"].to_numpy()[done:done + len(part)]
                out["held_score"], out["open"] = automaton.scores(*symbols(words))
                done += len(part)
                yield out

    # Ids may repeat, so rows are told apart by a number of their own.
    scored = stored(documents.select("doc_id", "text").mapInPandas(
        score, "doc_id long, n_tokens long, n_frequent long, frequent_score double, rare array<string>, "
               "held_score double, open array<long>").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("rare_word")).join(counts, F.col("rare_word") == F.col("word"))
            .select("row", F.lit(1).alias("n_rare"), F.log10(F.col("n") + 1).alias("rare_score"), F.lit(0.0).alias("gain")))
    if model.cut_short.any():
        codes = scored.select("row", F.explode("open").alias("open_code"))
        gained = gains(codes.select(F.col("open_code").alias("code")).distinct(), followers, shared)
        rare = rare.union(codes.join(gained, F.col("open_code") == F.col("code"))
                          .select("row", F.lit(0), F.lit(0.0), "gain"))
    looked_up = rare.groupBy(F.col("row").alias("of_row")).agg(*(F.sum(c).alias(c) for c in ("n_rare", "rare_score", "gain")))
    joined = scored.join(looked_up, F.col("row") == F.col("of_row"), "left")
    base = (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))
            - F.col("n_tokens") * F.lit(float(np.log10(total + size + 1))))
    return joined.select("doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                         (F.col("held_score") + F.coalesce("gain", F.lit(0.0))).alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    aside = held_out(7, 2)
    return score_texts(documents, documents.where(~aside)).withColumn("held_out", aside)
