"""Structured Streaming jobs that incrementally update stored tables.

Readings can arrive weeks late and must not be dropped, so no job uses a watermark. State that
would grow without bound is kept in date-partitioned tables instead of the state store, and each
micro-batch reads and rewrites only the affected partitions.
"""
