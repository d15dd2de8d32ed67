"""Structured Streaming jobs over the billing change feed.

The feed lands as Parquet files in a landing folder.  Each job keeps its
progress in a checkpoint under a state folder, so it can be stopped at any
point and restarted: Spark replays an unfinished micro-batch with the same
batch id and the same rows, and every write below is keyed by that id and
replaces its own output, so a replay leaves no duplicate.
"""
