"""Structured Streaming versions of the recurring jobs.

Each job reads newly landed files as a stream (no watermark: a late row for
a stored key is a correction, never dropped) and applies every micro-batch
with ``foreachBatch`` through the same keyed merges as the batch jobs.
Progress lives in the query's checkpoint, so a restart neither loses nor
repeats input, and every merge is idempotent, so a replayed micro-batch
leaves the tables unchanged.
"""
