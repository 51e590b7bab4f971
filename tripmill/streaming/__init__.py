"""Structured Streaming jobs that incrementally update the same tables as the batch jobs when files arrive.

Trips and their corrections can arrive months late, so no watermark can safely drop
late data. Per-trip state is therefore stored in each job's partitioned
table rather than in a state store, which would grow without bound.
"""
