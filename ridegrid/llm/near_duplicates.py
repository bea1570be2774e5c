"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles.  Documents with equal sets are one class from the start.  The
signatures of the classes are sorted in several orders, each starting at another hash function.  Documents
whose first signature values are equal in some order form a region there.  They stand next to each other, and
are compared with the neighbours in a window by signature.

A first round confirms what small regions have in common and links each document of a large one with the next.
That joins nearly all near copies, however many there are.  A second round compares every pair of a region that
the first one has left in different components, so no partner is lost in a large region.  Regions beyond a fixed
size are cut into blocks, whose pairs of blocks are compared by different tasks.  Links are confirmed by the exact
similarity of full sets, and joined to components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.components import connected_components
from ridegrid.llm.tables import few_ids, read_table, stored

HASHES = 128
ORDERS = 12
#: Signature values that a sort key holds; ties beyond them are broken by a hash of the id.
DEPTH = 8
#: Neighbours on either side that a document is compared with in each order.
WINDOW = 48
#: Share of equal signature values from which a pair is confirmed.  An estimate from 128 values of a pair at
#: 0.8 lies below this once in 3,000 times, and every pair has several chances.
LEAST_ESTIMATE = 0.68
#: Pairs from this estimate on are mostly joined by their neighbours; the second round looks at those that are not.
SURE_ESTIMATE = 0.9
#: Signature values that the documents of a region share.  Of pairs at 0.8, one in 5,000 shares none of the regions.
REGION = 3
#: Documents of a region that one task compares with as many others, and pairs compared at a time.
BLOCK = 8_192
PAIRS_AT_ONCE = 1 << 20
#: Bits that tell how many shingles two sets do not share.
PARITIES = 512
#: The same where full sets are at hand.
WIDE_PARITIES = 4096
#: Bytes of a row's sketch: the last byte of each signature value, the parities, the size of the set.
SKETCH = HASHES + PARITIES // 8 + 4
MIX = np.uint64(0x9E3779B97F4A7C15)
COEFFICIENTS = np.random.default_rng(5043).integers(0, 1 << 63, (2, HASHES, 1), dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; fewer words than the width are one shingle.

    Words are runs without ASCII white space, A-Z in lower case.  No text or no word: no shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(values) - width + 1)
    mixed = np.full(count, min(len(values), width), np.uint64)
    for k in range(min(width, len(values))):
        mixed = (mixed ^ values[k:k + count]) * MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def pack(shingles: np.ndarray) -> bytes:
    """The sorted hashes in six bytes each, which tell the shingles of two texts apart as surely as eight."""
    return (shingles >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Hashes as ``pack`` has left them, with zeros in the two bytes that are not kept."""
    values = np.zeros((len(packed) // 6, 8), np.uint8)
    values[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return values.view("<u8")[:, 0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each hash function over the shingles, as 32-bit integers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        values = shingles[None, start:start + 4096] * COEFFICIENTS[0] + COEFFICIENTS[1]
        least = np.minimum(least, values.min(axis=1))
    return (least >> np.uint64(32)).astype(">u4")


def parities(shingles: np.ndarray, parts: int = PARITIES) -> np.ndarray:
    """Bits that say for each of so many parts of the hash range whether it holds an odd number of shingles.

    Shared shingles cancel out between two sets, so the bits that differ count those that are not shared.
    """
    places = (shingles * MIX) >> np.uint64(64 - parts.bit_length() + 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=parts) & 1)


def most_odd(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most bits that differ between sets which share this percentage, by the sum of their sizes.

    The mean for the most shingles that they may hold apart, and four standard deviations.
    """
    apart = sizes * (100 - percent) / (100 + percent)
    none, twice = np.exp(-2 * apart / PARITIES), np.exp(-4 * apart / PARITIES)
    spread = np.sqrt(np.maximum(PARITIES / 4 * (1 - twice) - apart * twice, 0))
    return PARITIES / 2 * (1 - none) + 4 * spread + 1


def sketch(text: Column, width: int) -> Column:
    """Struct with the size of a text's shingle set, a digest of the set, its signature and its parities."""

    @F.pandas_udf("n_shingles long, digest binary, signature binary, parity binary")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            shingles = shingle_hashes(value, width)
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles).tobytes(),
                         parities(shingles).tobytes()) if len(shingles) else (0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "parity"])

    return sketches(text)


def orders(count: int) -> Column:
    """``tree, prefix`` for each order: the first ``count`` values of the signature, read from another place."""
    step = 4 * (HASHES // ORDERS)
    twice = F.concat("signature", "signature")
    return F.array(*(F.struct(F.lit(t).alias("tree"), F.substring(twice, t * step + 1, 4 * count).alias("prefix"))
                     for t in range(ORDERS)))


def forest(classes: DataFrame) -> DataFrame:
    """``tree, prefix, member, sketch``: each class once in every order, sorted within and across partitions."""
    keys = ["tree", "prefix", F.xxhash64("member")]
    rows = classes.select("member", "sketch", F.explode(orders(DEPTH)).alias("t")).select("t.*", "member", "sketch")
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def opened(sketches: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the signatures, parities as 64-bit words, and sizes of the sets."""
    held = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), SKETCH)
    return (held[:, :HASHES].copy(), held[:, HASHES:-4].copy().view(np.uint64),
            held[:, -4:].copy().view(np.uint32)[:, 0].astype(np.int64))


def neighbours(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs ``a, b`` of a sorted partition that look similar, and ``tree, region`` where there may be more.

    Those are regions that reach beyond a window or the partition, or have similar pairs that are not returned.
    """
    tail = None

    def regions(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.drop_duplicates().assign(a=None, b=None)[["a", "b", "tree", "region"]]

    for batch in batches:
        if not len(batch):
            continue
        batch["region"] = [x[:4 * REGION] for x in batch["prefix"]]
        if tail is None:
            yield regions(batch[["tree", "region"]].iloc[:1])
        else:
            batch = pd.concat([tail, batch], ignore_index=True)
        fresh = 0 if tail is None else len(tail)
        tail = batch.iloc[-WINDOW:]
        tree, member, region = (batch[c].to_numpy() for c in ("tree", "member", "region"))
        sketches, odd, sizes = opened(batch["sketch"])
        head = np.frombuffer(b"".join(x[:4] for x in region), np.uint32)
        far = np.flatnonzero((tree[:-WINDOW] == tree[WINDOW:]) & (region[:-WINDOW] == region[WINDOW:]))
        crowded = np.zeros(len(batch), bool)
        crowded[far] = crowded[far + WINDOW] = True
        more, pairs = crowded.copy(), []
        for gap in range(1, min(WINDOW, len(batch) - 1) + 1):
            first = np.flatnonzero((tree[:-gap] == tree[gap:]) & (head[:-gap] == head[gap:]))
            first = first[first + gap >= fresh]
            if not len(first):
                break
            apart = np.bitwise_count(odd[first] ^ odd[first + gap]).sum(axis=1)
            first = first[apart <= most_odd(sizes[first] + sizes[first + gap], percent)]
            equal = (sketches[first] == sketches[first + gap]).mean(axis=1)
            first, equal = first[equal >= LEAST_ESTIMATE], equal[equal >= LEAST_ESTIMATE]
            told = (gap == 1) | ((equal < SURE_ESTIMATE) & ~(crowded[first] | crowded[first + gap]))
            pairs.append(first[told] + np.array([[0], [gap]]))
            left = first[~told]
            more[left[region[left] == region[left + gap]]] = True
        if pairs:
            a, b = member[np.concatenate(pairs, axis=1)]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates().assign(
                tree=None, region=None)
        yield regions(batch.loc[more, ["tree", "region"]])
    if tail is not None:
        yield regions(tail[["tree", "region"]].iloc[-1:])


def share(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least this percentage of their union."""
    places = np.minimum(np.searchsorted(first, second), len(first) - 1)
    shared = int((first[places] == second).sum())
    return 100 * shared >= percent * (len(first) + len(second) - shared)


def similar_sets(first: Column, second: Column, percent: int) -> Column:
    """Whether two packed sets share at least this percentage of their union."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([share(unpack(a), unpack(b), percent) for a, b in zip(left, right, strict=True)], dtype=bool)

    return similar(first, second)


def pairs_apart(rows: pd.DataFrame, percent: int) -> Iterator[pd.DataFrame]:
    """``a, b, a_component, b_component, equal``: pairs of a region's documents that look similar across components.

    If the rows are of two blocks, only pairs of one and the other count.
    """
    rows = rows.sort_values("component", ignore_index=True)
    member, component, block = (rows[c].to_numpy() for c in ("member", "component", "block"))
    sketches, odd, sizes = opened(rows["sketch"])
    two, most = rows["low"].iloc[0] != rows["high"].iloc[0], most_odd(2 * sizes.max(), percent)
    after = np.searchsorted(component, component, "right")
    start = 0
    while start < len(rows) and after[start] < len(rows):
        begin = after[start]
        end = min(start + max(1, PAIRS_AT_ONCE // (len(rows) - begin)), len(rows))
        apart = np.zeros((end - start, len(rows) - begin), np.uint16)
        for word in range(odd.shape[1]):
            apart += np.bitwise_count(odd[start:end, word, None] ^ odd[None, begin:, word])
        first, second = np.nonzero(apart <= most)
        found = apart[first, second]
        first, second = first + start, second + begin
        good = (component[first] < component[second]) & (found <= most_odd(sizes[first] + sizes[second], percent))
        if two:
            good &= block[first] != block[second]
        first, second = first[good], second[good]
        equal = (sketches[first] == sketches[second]).mean(axis=1)
        yield pd.DataFrame({"a": member[first], "b": member[second], "a_component": component[first],
                            "b_component": component[second], "equal": equal})[equal >= LEAST_ESTIMATE]
        start = end


def best_of_each(pairs: pd.DataFrame) -> pd.DataFrame:
    """The most similar pair of each document."""
    ranked = pairs.sort_values("equal", ascending=False, kind="stable")
    return ranked[~ranked["a"].duplicated() | ~ranked["b"].duplicated()]


def best_pairs(rows: pd.DataFrame, percent: int) -> Iterator[pd.DataFrame]:
    """``a, b, a_component, b_component``: each document with what looks most like it in another component."""
    found = [best_of_each(part) for part in pairs_apart(rows, percent)]
    if found:
        yield best_of_each(pd.concat(found)).drop(columns="equal")


def true_links(rows: pd.DataFrame, percent: int) -> Iterator[pd.DataFrame]:
    """``a_component, b_component``: components with documents whose ``shingles`` are similar enough."""
    rows = rows.sort_values("member")
    members, sets, linked = rows["member"].to_numpy(), [unpack(s) for s in rows["shingles"]], set()
    sizes, odd = np.array([len(s) for s in sets]), np.stack([parities(s, WIDE_PARITIES) for s in sets]).view(np.uint64)
    for part in pairs_apart(rows, percent):
        for start in range(0, len(part), 1 << 16):
            pairs = part.iloc[start:start + (1 << 16)]
            first, second = np.searchsorted(members, pairs["a"]), np.searchsorted(members, pairs["b"])
            # Never more bits differ than shingles, so this leaves out no similar pair.
            apart = np.bitwise_count(odd[first] ^ odd[second]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes[first] + sizes[second]))
            for k, *both in zip(near, pairs["a_component"].to_numpy()[near], pairs["b_component"].to_numpy()[near], strict=True):
                if tuple(both) not in linked and share(sets[first[k]], sets[second[k]], percent):
                    linked.add(tuple(both))
    yield pd.DataFrame(list(linked), columns=["a_component", "b_component"], dtype=np.int64)


def within_regions(members: DataFrame, look: Callable[[pd.DataFrame], Iterator[pd.DataFrame]], found: str) -> DataFrame:
    """What ``look`` finds in regions of ``tree, region, member, component, sketch`` that have several components.

    It is given a region's rows, or those of two blocks of a large one at a time: every pair of rows meets.
    """
    keys = ["tree", "region", "low", "high"]
    mixed = (members.groupBy(F.col("tree").alias("of_tree"), F.col("region").alias("of_region"))
             .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("component").alias("least"),
                  F.max("component").alias("most")).where("least < most"))
    cells = (members.join(mixed, (F.col("tree") == F.col("of_tree")) & (F.col("region") == F.col("of_region")))
             .withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .select("low", "high", "block", *members.columns))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            borders = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1))
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                yield from look(batch.iloc[start:end])
            held = batch.iloc[borders[-1]:] if len(borders) else None
        if held is not None:
            yield from look(held)

    # Comparing takes long for few bytes: a fixed number of tasks keeps small partitions from being merged.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInPandas(compare, found).distinct()


def candidate_sets(pairs: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles`` of all documents in pairs ``a, b``."""

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([pack(shingle_hashes(t, width)) for t in texts], dtype=object)

    wanted = few_ids(pairs.select(F.explode(F.array("a", "b")).alias("id")), "candidate-ids")
    return stored(documents.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id"), "left_semi")
                  .select("doc_id", shingles("text").alias("shingles")), "candidate-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets share at least ``percent`` of their union."""
    return (pairs.join(sets.toDF("a_id", "a_set"), F.col("a") == F.col("a_id"))
            .join(sets.toDF("b_id", "b_set"), F.col("b") == F.col("b_id"))
            .where(similar_sets(F.col("a_set"), F.col("b_set"), percent)).select(*pairs.columns))


def renamed(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows with the component that theirs has become part of."""
    return (rows.join(joined.toDF("part", "whole"), F.col("component") == F.col("part"), "left")
            .withColumn("component", F.coalesce("whole", "component")).select(*rows.columns))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Documents are linked when their shingle sets share at least ``percent`` of their union; a component's id
    is its smallest doc_id, and that document is kept.  Null and empty texts have no shingles and no links.
    """

    sketches = stored(documents.select("doc_id", sketch(F.col("text"), width).alias("s")).select("doc_id", "s.*"),
                      "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id")),
                     "equal-sets")

    @F.pandas_udf("binary")
    def packed(signatures: pd.Series, parity: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([s[3::4] + p + int(n).to_bytes(4, "little")
                          for s, p, n in zip(signatures, parity, sizes, strict=True)], dtype=object)

    summary = packed("signature", "parity", "n_shingles").alias("sketch")
    distinct_sets = classes.select("class_id")
    members = (sketches.join(distinct_sets, F.col("doc_id") == F.col("class_id"), "left_semi")
               .select(F.col("doc_id").alias("member"), "signature", summary))
    near = stored(forest(members).mapInPandas(partial(neighbours, percent=percent),
                                              "a long, b long, tree int, region binary"), "neighbours")
    pairs = stored(near.where("a is not null").select("a", "b").distinct(), "candidates")
    components = connected_components(confirmed(pairs, candidate_sets(pairs, documents, width), percent))

    regions = few_ids(near.where("a is null").select(F.struct("tree", F.col("region").alias("prefix")).alias("open")),
                      "open-regions")
    inside = (sketches.where("n_shingles > 0").withColumn("t", F.explode(orders(REGION)))
              .join(regions, F.col("t") == F.col("open"), "left_semi")
              .join(distinct_sets, F.col("doc_id") == F.col("class_id"), "left_semi")
              .join(components, F.col("doc_id") == F.col("node"), "left")
              .select("t.tree", F.col("t.prefix").alias("region"), F.col("doc_id").alias("member"),
                      F.coalesce("component", "doc_id").alias("component"), summary))
    inside = stored(inside, "open-region-members")
    named = (classes.join(components, F.col("class_id") == F.col("node"), "left")
             .select(F.col("digest").alias("class_digest"), F.coalesce("component", "class_id").alias("component")))
    best = stored(within_regions(inside, partial(best_pairs, percent=percent),
                                 "a long, b long, a_component long, b_component long"), "best-pairs")
    sets = candidate_sets(best, documents, width)
    joined = connected_components(confirmed(best, sets, percent).select("a_component", "b_component"))
    # Who looks like anything in another component has a best pair; only those are compared in full.
    rest = renamed(inside, joined).join(sets, F.col("member") == F.col("doc_id")).drop("doc_id")
    named = renamed(named, joined)
    named = renamed(named, connected_components(within_regions(rest, partial(true_links, percent=percent),
                                                               "a_component long, b_component long")))
    return (sketches.select("doc_id", "n_shingles", "digest")
            .join(named, F.col("digest") == F.col("class_digest"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id."""
    repeats = near_duplicates(documents).where(~F.col("kept")).select(F.col("doc_id").alias("repeat_id"))
    whole = documents.select(F.struct(*documents.columns).alias("document"))
    return whole.join(repeats, F.col("document.doc_id") == F.col("repeat_id"), "left_anti").select("document.*")
