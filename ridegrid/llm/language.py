"""Language identification by unigram models over a fixed public vocabulary of word pieces.

A language gives every piece a probability.  The probability of a word is the sum over all ways to cut it
into pieces, computed from left to right by the forward algorithm; a text is scored by all of its words.
The pieces' probabilities come from how often they occur in labelled texts of the language.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.slices import Remembered, text_slices
from ridegrid.llm.tables import read_table

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
#: Longest piece used, its start mark included, and longest run of letters scored in one go; longer runs
#: are scored as consecutive parts.
PIECE_LENGTH = 8
RUN_LENGTH = 32
#: At most about this many labelled texts of each language are used for fitting.
FIT_TEXTS = 5000
SMOOTHING = 0.1
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def public_pieces(path: str | None = None) -> list[str]:
    """Lower-case pieces of letters from a sentencepiece vocabulary, up to the longest length used."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in pieces if len(p) <= PIECE_LENGTH and p == p.lower()
                  and LETTERS.fullmatch(p.removeprefix(START) or "a"))


def runs(text: str) -> list[str]:
    """Letter runs of a lower-case text, each with a start mark, long ones in parts."""
    return [part for run in LETTERS.findall(text) if any(map(str.isalpha, run))
            for marked in [START + run] for part in
            (marked[k:k + RUN_LENGTH] for k in range(0, len(marked), RUN_LENGTH))]


class Pieces:
    """Finds all vocabulary pieces in many runs at a time."""

    def __init__(self, pieces: list[str]):
        keys = np.zeros(len(pieces), np.uint64)
        for length in range(1, PIECE_LENGTH + 1):
            rows = [i for i, p in enumerate(pieces) if len(p) == length]
            if rows:
                points = self.points([pieces[i] for i in rows], length)
                keys[rows] = self.windows(points)[length - 1][:, 0]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.size = len(pieces)

    @staticmethod
    def points(same_length: list[str], length: int) -> np.ndarray:
        return np.frombuffer("".join(same_length).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)

    @staticmethod
    def windows(points: np.ndarray) -> list[np.ndarray]:
        """For each length, hashes of the windows of that length by start position."""
        letters = (points.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
        letters ^= letters >> np.uint64(29)
        out = [letters]
        for length in range(2, min(PIECE_LENGTH, points.shape[1]) + 1):
            out.append(out[-1][:, :-1] * MULTIPLIER + letters[:, length - 1:])
        return out

    def find(self, points: np.ndarray) -> list[np.ndarray]:
        """For each length, the piece at each start position, or the number of pieces where there is none."""
        found = []
        for keys in self.windows(points):
            places = np.minimum(np.searchsorted(self.keys, keys), self.size - 1)
            found.append(np.where(self.keys[places] == keys, self.order[places], self.size))
        return found


def by_length(texts: list[str]) -> Iterator[tuple[int, list[int]]]:
    groups: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(len(text), []).append(i)
    return iter(groups.items())


class LanguageModel:
    """Piece probabilities per language; workers keep the scores of the words that they have seen."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray):
        """``counts``: occurrences by language and piece."""
        self.languages = languages
        self.pieces = Pieces(pieces)
        smoothed = counts + SMOOTHING
        probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
        # The last column is for no piece at all; single letters outside the vocabulary get a small value.
        self.table = np.vstack([probabilities.T, np.zeros(len(languages))])
        self.rare = 1e-7
        self.known = Remembered()
        self.rows = np.zeros((0, len(languages) + 1))

    def run_scores(self, texts: list[str]) -> np.ndarray:
        """Log-probability of each run in each language, summed over all segmentations."""
        scores = np.zeros((len(texts), len(self.languages)))
        for length, rows in by_length(texts):
            found = self.pieces.find(self.pieces.points([texts[i] for i in rows], length))
            forward = np.zeros((length + 1, len(rows), len(self.languages)))
            forward[0] = 1
            for end in range(1, length + 1):
                for size in range(1, min(end, PIECE_LENGTH) + 1):
                    step = self.table[found[size - 1][:, end - size]]
                    forward[end] += forward[end - size] * (np.maximum(step, self.rare) if size == 1 else step)
            scores[rows] = np.log(forward[length])
        return scores

    def word_rows(self, words: list[str]) -> range:
        """Adds a row of scores for each white-space separated word: the sums over its letter runs."""
        split = [runs(w) for w in words]
        flat = [run for word in split for run in word]
        place = {run: i for i, run in enumerate(dict.fromkeys(flat))}
        scores = self.run_scores(list(place))[[place[run] for run in flat]]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        owner = np.repeat(np.arange(len(words)), counts)
        # The last column tells how many runs a word has.
        rows = np.stack([*(np.bincount(owner, column, len(words)) for column in scores.T), counts], axis=1)
        self.rows = np.concatenate([self.rows, rows]) if self.known else rows
        return range(len(self.rows) - len(words), len(self.rows))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Most probable language and its probability among all; ``und`` and 0 for null or no letter."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        split = [(text or "").lower().split() for text in texts]
        self.known.add_missing(set().union(*split), self.word_rows)
        out = []
        for words in split:
            if not words:
                out.append((UNKNOWN, 0.0))
                continue
            *scores, lettered = self.rows[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0)
            best = int(np.argmax(scores))
            out.append((self.languages[best], float(1 / np.exp(np.array(scores) - scores[best]).sum())) if lettered
                       else (UNKNOWN, 0.0))
        return out


def fit(labelled: DataFrame, pieces: list[str]) -> LanguageModel:
    """A model from ``text, lang, doc_id``: a hash of the id picks at most about FIT_TEXTS texts a language."""
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(pieces, [], np.zeros((0, len(pieces))))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, FIT_TEXTS / n))))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text")

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Pieces(pieces)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts.dropna() for w in t.lower().split())
                counted = Counter()
                for word, n in words.items():
                    for run in runs(word):
                        counted[run] += n
                names, total = list(counted), np.zeros(len(pieces) + 1)
                for length, rows in by_length(names):
                    weights = np.array([counted[names[i]] for i in rows], float)
                    for found in index.find(index.points([names[i] for i in rows], length)):
                        total += np.bincount(found.ravel(), np.repeat(weights, found.shape[1]), len(pieces) + 1)
                seen = np.flatnonzero(total[:-1])
                yield pd.DataFrame({"lang": lang, "piece": seen, "n": total[seen]})

    # One row per language and piece: the vocabulary and the label set bound what reaches the driver.
    totals = (sample.mapInPandas(occurrences, "lang string, piece long, n double")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), len(pieces)))
    counts[[languages.index(x) for x in totals["lang"]], totals["piece"].astype(int)] = totals["n"]
    return LanguageModel(pieces, languages, counts)


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language and its probability among the model's languages."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in text_slices(texts) for row in shared.value.predict(part)]
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)


def held_out(every: int, remainder: int) -> Column:
    """Whether a document is kept from fitting, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == remainder


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from fitting."""
    documents = read_table(spark, data_dir, "documents")
    aside = held_out(4, 2)
    model = fit(documents.where(~aside), public_pieces())
    return documents.select("doc_id", aside.alias("held_out"), identify(spark, F.col("text"), model).alias("found")
                            ).select("doc_id", "held_out", "found.*")


def keep_identified(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language is recognised: some letters, and one language above all others together."""
    model = fit(documents.where(~held_out(4, 2)), public_pieces())
    found = identify(spark, F.col("text"), model)
    return (documents.select(F.struct(*documents.columns).alias("document"), found.alias("found"))
            .where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") > 0.5)).select("document.*"))
