"""Connected components of a graph given by its links, by alternating star contractions.

Each step hangs a node's neighbours under the smallest node it knows, first the larger neighbours and then
the smaller ones.  After a few steps every component is a star around its smallest node.  Minima are
aggregated within tasks first, and the joins may be split where a node has very many links.

A group of near copies can have far more links than nodes.  Links that join nothing new among those of one task are
therefore left out at the start; what remains connects the same nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.tables import stored


#: Links that one task looks through for those that join something.
LINKS_PER_TASK = 500_000


def joining_links(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, without those that close a circle within a partition."""

    def joining(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        above: dict = {}

        def root(node):
            up = above.setdefault(node, node)
            while up != node:
                above[node] = above[up]
                node, up = up, above[up]
            return node

        for batch in batches:
            kept = []
            for first, second in zip(batch.iloc[:, 0].tolist(), batch.iloc[:, 1].tolist(), strict=True):
                first, second = root(first), root(second)
                above[first] = second
                kept.append(first != second)
            yield batch[np.array(kept, bool)]

    return links.mapInPandas(joining, links.schema)


def _hang(links: DataFrame, node: str, other: str) -> DataFrame:
    """``node, other, least``: each link with the smallest neighbour of its node, or the node itself."""
    least = links.groupBy(F.col(node).alias("of_node")).agg(F.min(other).alias("found"))
    return links.join(least, F.col(node) == F.col("of_node")).select(
        node, other, F.least("found", node).alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is not the smallest of its component.

    ``links`` has two id columns; repeated links and links to oneself do no harm.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).where("node <> least").distinct()
    stars = stored(stars, "links")
    stars = stored(joining_links(stars.coalesce(1 + stars.count() // LINKS_PER_TASK)), "joining-links")
    before = None
    while (now := _fingerprint(stars)) != before and now[0]:
        before = now
        both = stars.union(stars.select("least", "node")).toDF("node", "other")
        large = _hang(both, "node", "other").where("other > node").select(F.col("other").alias("node"), "least")
        large = large.where("node <> least").distinct()
        hung = _hang(large.toDF("node", "other"), "node", "other")
        small = hung.select(F.col("other").alias("node"), "least").union(hung.select("node", "least"))
        stars = stored(small.where("node <> least").distinct(), "links")
    return stars.toDF("node", "component")
