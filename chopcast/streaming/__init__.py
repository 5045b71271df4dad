"""Structured Streaming jobs that update tables incrementally.

A candle may be revised weeks after its event time, so no watermark would be safe, and without one
Spark's state store would grow unbounded. These jobs keep their state in the output tables instead:
each micro-batch is merged into the partitions it affects. The merges are idempotent and
order-independent, so replaying a batch after a failure neither loses nor duplicates rows.
"""
