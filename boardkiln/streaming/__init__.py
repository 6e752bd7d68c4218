"""Structured Streaming versions of the incremental jobs.

Each stream keeps its progress in a checkpoint folder and writes its results as
numbered batch folders committed by one rename, so a restarted stream that replays
its last batch finds that batch already written and moves on: no loss, no repeats.
"""
