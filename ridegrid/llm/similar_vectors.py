"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest pivots in order of nearness.  An inverted list holds the vectors
that have a pivot in their description.  Vectors that meet in a list and share enough pivots are compared
by their exact cosine.  Lists are split into blocks of bounded size, and each pair of blocks is one group of
rows, so a pivot with very many vectors is spread over tasks.  Groups return sums and spanning links, never
all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.components import connected_components
from ridegrid.llm.tables import read_table, stored

#: Size of the sample of vectors that serve as pivots.
PIVOTS = 256
#: Pivots in a description, and how many of them two vectors must share to be compared.
DESCRIBED = 10
SHARED = 2
BLOCK = 1500


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pick_pivots(vectors: DataFrame) -> np.ndarray:
    """A fixed pseudo-random sample of the vectors, as unit vectors."""
    rows = vectors.orderBy(F.xxhash64("class_id"), "class_id").limit(PIVOTS).select("vector").collect()
    return unit_rows(pd.Series([r["vector"] for r in rows], dtype=object)) if rows else np.zeros((0, 0))


def compare_blocks(left: pd.DataFrame, right: pd.DataFrame, least: float) -> pd.DataFrame:
    """What two blocks of one inverted list add: links of each vector, and a link towards its smallest relative.

    A pair meets once in the list of every pivot that it shares, so each meeting counts as that fraction.
    """
    same = left is right
    a, b = unit_rows(left["vector"]), unit_rows(right["vector"])
    marks = [np.zeros((len(x), PIVOTS), np.float32) for x in (a, b)]
    for mark, frame in zip(marks, (left, right), strict=True):
        mark[np.arange(len(mark))[:, None], np.array(frame["pivots"].tolist())] = 1
    shared = marks[0] @ marks[1].T
    linked = (a @ b.T >= least) & (shared >= SHARED)
    if same:
        np.fill_diagonal(linked, False)
    weights = np.where(linked, 1 / np.maximum(shared, 1), 0)
    ids = left["class_id"].to_numpy(), right["class_id"].to_numpy()
    labels, before = [ids[0].copy(), ids[1].copy()], None
    nothing = np.iinfo(np.int64).max
    while before != (now := tuple(int(x.astype(np.uint64).sum()) for x in labels)):
        before = now
        labels[0] = np.minimum(labels[0], np.where(linked, labels[1][None, :], nothing).min(axis=1))
        labels[1] = np.minimum(labels[1], np.where(linked, labels[0][:, None], nothing).min(axis=0))
        if same:
            labels = [np.minimum(*labels)] * 2
    sides = [(ids[0], labels[0], weights @ right["copies"].to_numpy())]
    if not same:
        sides.append((ids[1], labels[1], weights.T @ left["copies"].to_numpy()))
    out = pd.concat(pd.DataFrame({"class_id": i, "relative": r, "links": n}) for i, r, n in sides)
    return out[out["links"] > 0]


def near_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors are linked from a cosine of ``least``.  Equal vectors are compared once, with the number of their
    copies.  Null and zero vectors, those with null or non-finite components, and those of another length
    than most have no links.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, vector).alias("vector"))
    lengths = rows.where("vector is not null").groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    rows = rows.withColumn("vector", F.when(F.size("vector") == (usual["length"] if usual else 0), F.col("vector")))
    rows = rows.withColumn("digest", F.when(F.col("vector").isNotNull(), F.sha2(F.to_json("vector"), 256)))
    rows = stored(rows, "vectors")
    classes = stored(rows.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "equal-vectors")
    members = classes.join(rows.select("vec_id", "vector"), F.col("class_id") == F.col("vec_id")).drop("vec_id")
    pivots = spark.sparkContext.broadcast(pick_pivots(members))

    @F.pandas_udf("array<int>")
    def describe(vectors: pd.Series) -> pd.Series:
        nearness = unit_rows(vectors) @ pivots.value.T
        return pd.Series(list(np.argsort(-nearness, axis=1, kind="stable")[:, :DESCRIBED].astype(np.int32)))

    described = stored(members.select("class_id", "copies", "vector", describe("vector").alias("pivots")), "described")
    postings = described.withColumn("pivot", F.explode("pivots"))
    # One row per pivot: the number of blocks of its list.
    blocks = {r["pivot"]: -(-r["count"] // BLOCK) for r in postings.groupBy("pivot").count().collect()}
    if not blocks:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    count = F.element_at(F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)), F.col("pivot"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    grouped = (postings.withColumn("blocks", count.cast("int")).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                       "class_id", "copies", "vector", "pivots"))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        left = frame[frame["own"] == low]
        right = left if low == high else frame[frame["own"] == high]
        if left.empty or right.empty:
            return pd.DataFrame({"class_id": [], "relative": [], "links": []})
        return compare_blocks(left, right, least)

    found = stored(grouped.groupBy("pivot", "low", "high").applyInPandas(
        compare, "class_id long, relative long, links double"), "vector-links")
    links = found.groupBy(F.col("class_id").alias("linked_id")).agg(F.round(F.sum("links")).cast("long").alias("others"))
    components = connected_components(found.select("class_id", "relative"))
    named = (classes.join(links, F.col("class_id") == F.col("linked_id"), "left")
             .join(components, F.col("class_id") == F.col("node"), "left")
             .select(F.col("digest").alias("class_digest"), F.coalesce("component", "class_id").alias("found"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("found_links")))
    return (rows.select("vec_id", "digest").join(named, F.col("digest") == F.col("class_digest"), "left")
            .select("vec_id", F.coalesce("found_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("found", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
