"""Structured Streaming jobs that incrementally update stored tables as files land in a folder.

Late rows must never be dropped, so no watermarks are used. Spark replays an interrupted batch from its checkpoint
with the same batch ID and the pre-batch state, and table writes are idempotent per batch ID, which gives
exactly-once semantics.
"""
