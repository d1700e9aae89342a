"""Structured Streaming versions of the incremental jobs.

Streams read the raw tables (or tables derived from them) as file streams. State is
kept either in Spark's state store (streaming aggregations) or in batch logs: tables
of per-micro-batch outputs whose writes are idempotent per batch id, so a restarted
query that replays a batch neither loses nor repeats rows.
"""
