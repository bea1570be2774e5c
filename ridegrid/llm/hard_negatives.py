"""Hard negatives: vectors of other labels that score almost as high with an anchor as one of its own label.

Vectors are packed into R-trees by sort-tile-recursive packing.  At the cluster level, the vectors of a label are
cut into slabs along their first component, and slabs above ``TREE_ROWS`` vectors are dealt to several trees, so
equal vectors in any number spread over tasks.  Within a tree they are sorted and cut along further components
down to leaves.  A box gives an interval for each component's product with the anchor, and so for the score.  A
search takes boxes from a queue, highest possible score first, and leaves out those that miss the window of
wanted scores or lie strictly below the k-th result.

Scores are sums of whole numbers, computed in double precision wherever that is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.archives import file_system
from ridegrid.llm.tables import stored

TREE_ROWS = 8192
LEAF_ROWS = 128
CHILDREN = 16
#: Slabs along the first component that a label may have before vectors are dealt by id.
SLABS = 256
#: Components that vectors are sorted by within a tree.
SORTED = 3
ANCHORS_READ = 1024
EXACT = float(1 << 53)


def whole_numbers(vectors: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if the vector or any component is null or not finite."""
    finite = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vectors, lambda x: F.floor(x.cast("double") * scale)))


def packed_order(points: np.ndarray, rows: np.ndarray, component: int = 0) -> np.ndarray:
    """Rows in an order whose runs of ``LEAF_ROWS`` have small boxes."""
    rows = rows[np.argsort(points[rows, component], kind="stable")]
    left = min(SORTED, points.shape[1]) - component
    leaves = -(-len(rows) // LEAF_ROWS)
    if left <= 1 or leaves <= 1:
        return rows
    per_slab = LEAF_ROWS * -(-leaves // round(leaves ** (1 / left) + 0.5))
    return np.concatenate([packed_order(points, rows[i:i + per_slab], component + 1)
                           for i in range(0, len(rows), per_slab)])


class Windows(NamedTuple):
    """Searches of one anchor: the lowest and highest wanted score of each."""

    low: np.ndarray
    high: np.ndarray


class BoxTree:
    """Vectors of whole numbers under minimum bounding boxes."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = packed_order(points, np.arange(len(ids))) if points.shape[1] else np.arange(len(ids))
        self.ids, self.points = ids[order], points[order]
        self.floats = self.points.astype(float)
        starts = np.arange(0, len(ids), LEAF_ROWS)
        lows, highs = np.minimum.reduceat(self.floats, starts), np.maximum.reduceat(self.floats, starts)
        self.levels = [(lows, highs)]
        while len(lows) > 1:
            starts = np.arange(0, len(lows), CHILDREN)
            lows, highs = np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)
            self.levels.append((lows, highs))
        self.largest = float(np.abs(self.floats).sum(axis=1).max())

    def scores(self, anchor: np.ndarray, rows: slice) -> np.ndarray:
        if self.largest * np.abs(anchor.astype(float)).max(initial=0) < EXACT:
            return (self.floats[rows] @ anchor.astype(float)).astype(np.int64)
        return np.array([sum(a * b for a, b in zip(p, anchor.tolist())) for p in self.points[rows].tolist()], object)

    def search(self, anchor_id: int, anchor: np.ndarray, windows: Windows, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, ids and scores of the first ``k`` other vectors: highest score, then smallest id."""
        up, down = np.maximum(anchor, 0).astype(float), np.minimum(anchor, 0).astype(float)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows.low]
        needed = windows.low.astype(float)  # a window's lowest score that still matters
        slack = 1 + 1e-9 * self.largest * max(up.max(initial=0), -down.min(initial=0))
        queue = []

        def open_boxes(level: int, first: int, last: int) -> None:
            lows, highs = (side[first:last] for side in self.levels[level])
            top, bottom = highs @ up + lows @ down + slack, lows @ up + highs @ down - slack
            useful = ((top[:, None] >= needed) & (bottom[:, None] <= windows.high)).any(axis=1)
            for i in np.flatnonzero(useful):
                heapq.heappush(queue, (-top[i], level, first + int(i)))

        open_boxes(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue and -queue[0][0] >= needed.min():
            _, level, box = heapq.heappop(queue)
            if level:
                open_boxes(level - 1, box * CHILDREN, (box + 1) * CHILDREN)
                continue
            rows = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
            scores, ids = self.scores(anchor, rows), self.ids[rows]
            hits = (scores >= needed[:, None]) & (scores <= windows.high[:, None]) & (ids != anchor_id)
            for w in np.flatnonzero(hits.any(axis=1)):
                some = np.concatenate([found[w][0], ids[hits[w]]]), np.concatenate([found[w][1], scores[hits[w]]])
                best = np.lexsort((some[0], -some[1]))[:k]
                found[w] = some[0][best], some[1][best]
                if len(best) == k:
                    needed[w] = max(needed[w], float(some[1][best[-1]]))
        return found


def trees(rows: DataFrame) -> DataFrame:
    """Add ``slab`` and ``deal`` to ``vec_id, label, vector``: a tree holds the rows of one label, slab and deal."""
    first = F.coalesce(F.get("vector", F.lit(0)), F.lit(0))
    rows = rows.withColumn("length", F.size("vector")).withColumn("first", first)
    cuts = rows.groupBy("label", "length").agg(
        F.count("*").alias("size"), F.percentile_approx("first", [i / SLABS for i in range(1, SLABS)]).alias("cuts"))
    slabs = F.least(F.lit(SLABS), F.ceil(F.col("size") / TREE_ROWS))
    place = F.size(F.filter("cuts", lambda x: x < F.col("first")))
    rows = rows.join(cuts, ["label", "length"]).withColumn("slab", F.floor(place * slabs / SLABS)).drop("cuts", "size", "first")
    sizes = rows.groupBy("label", "length", "slab").agg(F.ceil(F.count("*") / TREE_ROWS).alias("deals"))
    deal = F.pmod(F.xxhash64("vec_id"), F.col("deals"))
    return rows.join(sizes, ["label", "length", "slab"]).withColumn("deal", deal).drop("deals")


def search_trees(packed: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, vec_id, score``: the first ``k`` vectors of every tree for each anchor's windows.

    ``anchors`` is a stored table of ``vec_id, label, vector, low, high``, the last two arrays with one entry per
    window.  Each tree reads all anchors in blocks from there.
    """
    path = anchors.inputFiles()

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        label, length = int(key[0]), int(key[1])
        points = np.array(frame["vector"].tolist(), np.int64).reshape(len(frame), length)
        tree, out = BoxTree(frame["vec_id"].to_numpy(np.int64), points), []
        named = pyarrow.dataset.field("label") == label
        for batch in read_blocks(path, named if same_label else ~named):
            for anchor_id, vector, low, high in zip(*(batch[c].to_pylist() for c in ("vec_id", "vector", "low", "high"))):
                if len(vector) == length:
                    windows = Windows(np.array(low, np.int64), np.array(high, np.int64))
                    for w, (ids, scores) in enumerate(tree.search(anchor_id, np.array(vector, np.int64), windows, k)):
                        out += [(anchor_id, w, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"])

    return packed.groupBy("label", "length", "slab", "deal").applyInPandas(
        search, "anchor_id long, window int, vec_id long, score long")


def read_blocks(files: list[str], condition) -> Iterator[pyarrow.RecordBatch]:
    """Rows of Parquet files in the shared folder, a block at a time."""
    if files:
        system = file_system(files[0])[0]
        data = pyarrow.dataset.dataset([file_system(f)[1] for f in files], format="parquet", filesystem=system)
        yield from data.to_batches(filter=condition, batch_size=ANCHORS_READ, batch_readahead=1, fragment_readahead=1)


def first_of(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` results of each search; a search has at most ``k`` from each tree."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def find_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vec_id, embedding, label``.

    ``is_anchor`` is a condition on ``vec_id``.  Scores are inner products of the vectors as ``whole_numbers``; higher
    ones come first, then smaller ids.  For each of an anchor's first ``positives`` vectors of its label, the first
    ``negatives`` vectors of other labels are returned that score ``least`` to ``most`` per cent as much.

    Rows without an id, a label or a usable vector take no part.  Of rows with the same id, the one with the
    smallest label and vector counts.  Vectors are compared with vectors of their own length only.
    """
    usable = embeddings.select("vec_id", "label", whole_numbers(F.col("embedding")).alias("vector")).dropna()
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    packed = stored(trees(one), "packed-vectors")
    anchors = packed.where(is_anchor).select("vec_id", "label", "vector")
    unlimited = anchors.select("*", F.array(F.lit(-(1 << 62))).alias("low"), F.array(F.lit(1 << 62)).alias("high"))
    near = search_trees(packed, stored(unlimited, "anchors"), True, positives)
    near = stored(first_of(near, ["anchor_id"], positives).select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")

    # 100 times the negative's score lies between ``least`` and ``most`` times the positive's.
    score = F.col("positive_score").cast("decimal(19,0)")
    low, high = F.ceil(score * least / 100).cast("long"), F.floor(score * most / 100).cast("long")
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", low.alias("l"), high.alias("h")))).alias("w"))
    windows = windows.select(F.col("anchor_id").alias("vec_id"), F.col("w.l").alias("low"), F.col("w.h").alias("high"))
    far = search_trees(packed, stored(anchors.join(windows, "vec_id"), "windows"), False, negatives)
    return first_of(far, ["anchor_id", "window"], negatives).join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
