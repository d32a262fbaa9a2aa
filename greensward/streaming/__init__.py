"""Structured Streaming jobs that incrementally update tables from survey responses and map edits.

Late, duplicate and out-of-order rows must all be handled without data loss, so there are no
watermarks. Each micro-batch is applied as an idempotent upsert. Combined with Spark's offset log,
this gives exactly-once results across restarts.
"""
