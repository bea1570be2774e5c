"""Structured Streaming jobs: enrichment, live counts, windows, key de-duplication."""

from contextlib import contextmanager


@contextmanager
def state_partitions(spark, count: int | None = None):
    """Start stateful streams with ``count`` state partitions (default: the cluster's parallelism), kept on disk.

    A stateful query fixes its number of state partitions when it first
    starts (they are recorded in the checkpoint), from
    ``spark.sql.shuffle.partitions``.  Micro-batches are small, so one
    partition per core is enough.  State grows with the number of keys, so it is kept in RocksDB, whose memory is
    bounded, and not in maps on the heap.  The session's own settings are restored.
    """
    count = count or spark.sparkContext.defaultParallelism
    store = "spark.sql.streaming.stateStore"
    settings = {"spark.sql.shuffle.partitions": str(count), f"{store}.rocksdb.boundedMemoryUsage": "true",
                f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield count
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
