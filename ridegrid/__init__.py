"""ridegrid: pickup clustering, enrichment and reporting on Spark.

The library learns geographic clusters of ride pickups with k-means, tags
batches and live streams of pickups with their nearest cluster and a sortable
row key, keeps the result as a keyed table partitioned by cluster, and answers
where and when pickups peak.  Everything runs as DataFrame / Spark SQL / MLlib /
Structured Streaming plans; no per-row Python runs in the hot path.
"""

__all__ = ["session", "schemas"]
