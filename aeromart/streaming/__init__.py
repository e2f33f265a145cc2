"""Streaming jobs that incrementally update stored tables as pages and listings arrive.

Listings can arrive weeks late and must not be dropped, so a watermark could never evict keys from
a state store. These jobs keep their state in date-partitioned tables instead, and each micro-batch
reads and rewrites only the affected partitions.
"""
