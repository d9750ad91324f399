"""Structured Streaming jobs that keep rates, alerts and conversions current.

Every stream reads its table as a file stream and checkpoints its progress in the
shared checkpoint folder. State is either Spark's own (a streaming aggregate in update
mode, or a dedup) or a changelog written per micro-batch into a `batch_id=N`
partition with dynamic overwrite, so a replayed batch replaces its own output and a
restarted stream neither loses nor double-applies rows. Current values are the newest
entry per key of the changelog.
"""
