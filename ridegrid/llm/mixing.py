"""Mixing sources to target weights by repeating or thinning their documents.

Each source is to supply its weight's share of all words, but no more than a fixed multiple of what it
has; what it cannot supply goes to the others by their weights.  A source's repetition rate is its target
over its size.  Every document is taken floor(rate) times, and once more with a probability equal to the
fraction, decided by a seeded hash of its id, so reruns take the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.tables import read_table, stored

#: Weights of the sources in code point order, repeating; documents without a source come last.
WEIGHTS = (5, 2, 1)
#: A source supplies at most this many times its own words.
MOST_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``; one row per source.

    Sources that reach their limit are those with the least room for their weight.  Taken in that order,
    the rest share what is left by weight, and the first source that fits under this share ends the list.
    The windows see one row per source, never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    room = Window.orderBy("room", "position")
    before = room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = (per_source
              .withColumn("position", F.row_number().over(order))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 ((F.col("position") - 1) % len(weights) + 1).cast("int")))
              .withColumn("limit", most_repeats * F.col("source_size"))
              .withColumn("room", F.col("limit") / F.col("weight")))
    shared = (ranked
              .withColumn("left", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("limit").over(before), F.lit(0)))
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("share", F.col("left") / F.col("weight_left")))
    level = shared.withColumn("level", F.max(F.when(F.col("share") <= F.col("room"), F.col("share"))).over(everything))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.coalesce("level", F.lit(float("inf"))))
    return level.select("source", "source_size", target.alias("target"))


def copies(rate: Column, key: Column, seed: int = SEED) -> Column:
    """How often to take a document: floor(rate), and once more with the fraction as probability."""
    chance = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_copies(documents: DataFrame, size: Column) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: the whole decision, without texts."""
    sizes = stored(documents.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = stored(source_targets(sizes).withColumnRenamed("source", "of_source"), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", copies(rate, F.col("doc_id")))
            .drop("of_source"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document, its source's size and target, and the words that the mix takes from it."""
    documents = read_table(spark, data_dir, "documents")
    return with_copies(documents, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents themselves, each as often as the mix takes it."""
    sizes = stored(documents.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size")), "source-sizes")
    targets = stored(source_targets(sizes).withColumnRenamed("source", "of_source"), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = documents.select(F.struct(*documents.columns).alias("document"))
    taken = whole.join(targets.select("of_source", rate.alias("rate")),
                       F.col("document.source").eqNullSafe(F.col("of_source")))
    repeats = F.array_repeat(F.lit(1), copies(F.col("rate"), F.col("document.doc_id")))
    return taken.select("document", F.explode(repeats)).select("document.*")
