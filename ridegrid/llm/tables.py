"""Reading tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read to the shared folder, and read it from there.

    The files survive lost executors, and their size is known to the optimiser.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def few_ids(ids: DataFrame, name: str, most: int = 2_000_000) -> DataFrame:
    """Distinct ids for a semi join, sent to all tasks if their number is small enough.

    Otherwise both sides are shuffled as usual; the result of the join is the same.
    """
    ids = stored(ids.distinct(), name)
    return F.broadcast(ids) if ids.count() <= most else ids
