"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job is a :class:`~spendloom.streaming.job.StreamJob` that can run against a live input directory. Its companion
``stream_*`` function replays historical data through the same job and returns the final table.
"""
