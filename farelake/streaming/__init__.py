"""Streaming queries that update the lake as files arrive.

Trips can arrive months late, and a faulty meter clock can report times years in the future, so no
query uses a watermark: it would drop valid trips. Aggregates with few keys use Spark's state store.
Those with unbounded keys are stored in Parquet, where each batch reads only the affected months.

A streaming file source treats every new file as new rows, so stream only from append-only layers.
After a job overwrites partitions of a layer, restart that layer's streams with a new checkpoint.
"""
