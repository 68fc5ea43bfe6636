"""Incremental jobs on Structured Streaming.

Each job reads its input as a stream of files and merges every micro-batch into
a keyed Parquet table partitioned by a coarse time bucket. Merges are
idempotent: a batch replayed after a failure (Spark re-runs the batch recorded
in the checkpoint's offset log) rewrites the same partitions with the same
rows, so nothing is counted twice or skipped across restarts.
"""
