"""Ordered scans that stay parallel: running maxima, gaps and row numbers.

A window partitioned by topic partition or by file would send a whole
partition or file to one task.  These operators split the order into blocks
of ``2**block_bits`` consecutive positions instead: each block is scanned by
its own window (bounded size), and a small per-block summary carries what the
earlier blocks contribute (prefix maxima, counts, last positions).  The summary
has one row per block, so it is a tiny fraction of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16
#: Ranges, at most, that the blocks of one order are dealt to when their counts are summed up.
RANGES = 1000


def _block(position: Column, block_bits: int) -> Column:
    return F.shiftright(position, block_bits)


def running_max_before(df: DataFrame, group: list[str], position: str, value: str,
                       out: str = "prior_max", block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add the largest ``value`` among rows with a smaller ``position`` in the same group.

    The frame is a RANGE over the position, so rows sharing a position (copies)
    never count as earlier than each other and need not be removed first.
    """
    blocked = df.withColumn("_blk", _block(F.col(position), block_bits))
    inner = Window.partitionBy(*group, "_blk").orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in", F.max(value).over(inner))
    summary = blocked.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    outer = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_before", F.max("_bmax").over(outer)).drop("_bmax")
    joined = within.join(carried, [*group, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_in", "_before")).drop("_blk", "_in", "_before")


def missing_ranges(positions: DataFrame, group: list[str], position: str,
                   block_bits: int = BLOCK_BITS) -> DataFrame:
    """Maximal runs of absent positions between each group's least and greatest one.

    Repeated positions are harmless (a copy follows its original at distance
    0), so no de-duplication pass is needed.  Returns ``group..., gap_start,
    gap_end`` (inclusive).
    """
    blocked = positions.withColumn("_blk", _block(F.col(position), block_bits))
    inner = Window.partitionBy(*group, "_blk").orderBy(position)
    within = (blocked.withColumn("_prev", F.lag(position).over(inner))
              .where(F.col(position) - F.col("_prev") > 1)
              .select(*group, (F.col("_prev") + 1).alias("gap_start"), (F.col(position) - 1).alias("gap_end")))
    summary = blocked.groupBy(*group, "_blk").agg(F.min(position).alias("_lo"), F.max(position).alias("_hi"))
    outer = Window.partitionBy(*group).orderBy("_blk")
    across = (summary.withColumn("_prev_hi", F.lag("_hi").over(outer))
              .where(F.col("_lo") - F.col("_prev_hi") > 1)
              .select(*group, (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end")))
    return within.unionByName(across)


def row_numbers(df: DataFrame, order: list[str], block_key: Column, out: str = "n") -> DataFrame:
    """Dense 0-based position of each row in the global order ``order``.

    ``block_key`` must be monotone in ``order`` (e.g. ``(file_name, line_no >> 16)``
    as a struct); rows of one block are numbered by a bounded window.  A block
    starts after the rows of earlier blocks in its range of blocks, and after
    those of all earlier ranges.  Ranges are parted by some of the blocks, picked
    by hash, so many small files spread over tasks as well.
    """
    blocked = df.withColumn("_blk", block_key)
    counts = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    parting = (counts.select("_blk").orderBy(F.xxhash64("_blk"), "_blk").limit(RANGES - 1)
               .agg(F.collect_list("_blk")).scalar())
    ranged = counts.withColumn("_parting", parting).select("_blk", "_cnt", F.size(
        F.filter("_parting", lambda first: first <= F.col("_blk"))).alias("_range"))
    totals = (ranged.groupBy("_range").agg(F.sum("_cnt").alias("_total"))
              .agg(F.collect_list(F.struct("_range", "_total"))).scalar())
    earlier = F.aggregate("_totals", F.lit(0).cast("long"), lambda before, total: before + F.when(
        total["_range"] < F.col("_range"), total["_total"]).otherwise(0))
    prefix = Window.partitionBy("_range").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.withColumn("_totals", totals).select("_blk", (earlier + F.coalesce(F.sum("_cnt").over(prefix), F.lit(0))).alias("_base"))
    inner = Window.partitionBy("_blk").orderBy(*order)
    numbered = blocked.withColumn("_in", F.row_number().over(inner) - 1)
    return (numbered.join(offsets, "_blk", "left")
            .withColumn(out, (F.col("_base") + F.col("_in")).cast("long"))
            .drop("_blk", "_in", "_base"))
