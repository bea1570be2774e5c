"""Chart counts that follow the enriched stream, kept in a stored table.

Every micro-batch appends its pickups to a live table, which SQL can query by name, and its counts per minute of
publish time to a chart table.  Both are written from the same records and a repeated batch replaces its own part,
so charts neither lose nor double pickups.  A chart at any minute adds up what came until then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions.geo import Centers
from ridegrid.schemas import CHART_COUNTS, ENRICHED_LOG
from ridegrid.sources.parts import Parts
from ridegrid.streaming.enrich_stream import Target, enriched_records, write_parts

#: Columns that each chart groups by.
CHARTS = {"hour_cluster": ("hr", "cid"), "cluster": ("cid",), "hour": ("hr",), "day_cluster": ("day", "cid"),
          "cluster_base": ("cid", "base")}
GROUP = ["chart", "hr", "day", "cid", "base"]


def counts_per_minute(rows: DataFrame) -> DataFrame:
    """Pickups per minute of publish time, chart and group."""
    values = {"hr": F.hour("dt"), "day": F.dayofmonth("dt"), "cid": F.col("cid"), "base": F.col("base")}
    charts = F.array(*(F.struct(F.lit(name).alias("chart"), *((values[c] if c in keys else F.lit(None)).cast(
        CHART_COUNTS[c].dataType).alias(c) for c in values)) for name, keys in CHARTS.items()))
    return (rows.select(F.date_trunc("minute", "timestamp").alias("minute"), F.inline(charts))
            .groupBy("minute", *GROUP).agg(F.count(F.lit(1)).alias("ct")))


class LiveCharts:
    """The live table ``name`` and its charts, stored under a folder."""

    def __init__(self, spark, folder: str, name: str):
        self.name = name
        self.pickups, self.charts = Parts(spark, f"{folder}/pickups", ENRICHED_LOG), Parts(spark, f"{folder}/charts", CHART_COUNTS)
        for parts in (self.pickups, self.charts):
            if parts.number() is None:
                parts.publish({})
        self.show()

    def show(self) -> None:
        """Let the name stand for all pickups written so far."""
        self.pickups.read().createOrReplaceTempView(self.name)

    def start(self, records: DataFrame, centers: Centers, checkpoint_dir: str,
              after: Callable[[int], None] | None = None) -> StreamingQuery:
        """Follow a stream of topic records; ``after`` is called with each batch's number once it shows."""
        def shown(number: int) -> None:
            self.show()
            if after:
                after(number)

        def save(batch: DataFrame, part: str) -> list[str]:
            batch.persist()
            try:
                return [self.pickups.write(batch, part), self.charts.write(counts_per_minute(batch), part)]
            finally:
                batch.unpersist()

        targets = [Target(self.pickups, ("cid", "_id")), Target(self.charts, ("chart", "minute"))]
        return write_parts(enriched_records(records, centers), targets, save, checkpoint_dir, shown)

    def now(self) -> DataFrame:
        """All charts as they stand: ``chart, hr, day, cid, base, ct``."""
        return self.charts.read().groupBy(*GROUP).agg(F.sum("ct").alias("ct"))

    def history(self) -> DataFrame:
        """Each group's count from the start to the end of every minute in which it grew."""
        minutes = self.charts.read().groupBy("minute", *GROUP).agg(F.sum("ct").alias("ct"))
        so_far = Window.partitionBy(*GROUP).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
        return minutes.select("minute", *GROUP, F.sum("ct").over(so_far).alias("ct"))
