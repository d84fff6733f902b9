"""Structured Streaming jobs.

Each job takes its input streams and a ``runner.StreamOptions`` and returns the running query.
Offsets and state are stored in the options' checkpoint folder and every sink is idempotent, so a
job restarted from the same checkpoint neither loses nor duplicates input.

Late data is not dropped by default, so deduplication state grows with the input. Jobs with such
state accept a ``max_delay`` to bound it.
"""
