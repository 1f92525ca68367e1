"""Structured Streaming jobs that incrementally update tables from any streaming DataFrame.

Events are accepted no matter how late they arrive, so no job uses a watermark. Without one, Spark
cannot evict state, so the state store holds only inherently small state, such as per-service
totals. State that grows with traffic is stored in day-partitioned tables, and each micro-batch
reads and rewrites only the affected partitions.
"""
