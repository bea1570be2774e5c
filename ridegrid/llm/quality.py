"""Quality rules for texts: word statistics, and zstandard ratios within limits for each length.

Text that repeats itself compresses far better than prose of its length, and encoded or random data far
worse.  Both are judged on the whole document and on each fixed chunk of it, so a long document with one
damaged part is seen as well.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5
CHUNK = 2048
#: Texts of fewer bytes than the first figure keep their ratio (compressed size over size) between the second
#: and an upper limit: the third for texts mostly in ASCII, the last for others.  Upper limits lie between
#: prose and base64 of that length.  Short texts in Chinese or Japanese compress no better than base64, which
#: is ASCII only.  Very short texts carry the format's own overhead, so only repetition counts there.
BANDS = ((256, 0.30, 10.0, 10.0), (384, 0.28, 0.87, 10.0), (512, 0.28, 0.82, 10.0), (1024, 0.28, 0.77, 0.90),
         (2048, 0.25, 0.70, 0.76), (4096, 0.25, 0.68, 0.68), (16384, 0.20, 0.65, 0.65), (float("inf"), 0.15, 0.65, 0.65))
#: Limits of the ratio of each chunk.
CHUNK_BAND = (0.12, 0.68)
ASCII = bytes(range(128))


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words inside repeated five-word windows.

    Words are runs without ASCII white space, which is what splitting bytes at white space yields.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    breaks = sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(*(words[k:] for k in range(WINDOW)), strict=False))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + WINDOW - max(covered, start)
                covered = start + WINDOW
    return n, len(text) - breaks, symbols, len(lines) - len(set(lines)), repeated


def compresses_like_text(data: bytes) -> bool:
    """Whether the whole and every full chunk have a zstandard ratio within their limits."""
    compressor = zstandard.ZstdCompressor(level=3)
    ratio = len(compressor.compress(data)) / len(data)
    low, *highs = next(limits for below, *limits in BANDS if len(data) < below)
    if not low <= ratio <= highs[4 * len(data.translate(None, ASCII)) > len(data)]:
        return False
    for start in range(0, len(data) - CHUNK + 1, CHUNK):
        if not CHUNK_BAND[0] <= len(compressor.compress(data[start:start + CHUNK])) / CHUNK <= CHUNK_BAND[1]:
            return False
    return True


def quality_report(text: Column) -> Column:
    """Struct with the statistics, whether the plain rules fail, and whether the text is kept.

    Null counts as an empty text, which fails for having fewer than ten words.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, kept boolean")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            value = value or ""
            stats = word_statistics(value)
            failed = stats[0] < 10 or 100 * stats[4] > 20 * stats[0]
            kept = not failed and compresses_like_text(value.encode("utf-8", "surrogatepass"))
            rows.append((*stats, failed, kept))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept"])

    return report(text)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", quality_report(F.col("text")).alias("found")).select("doc_id", "found.*")
