"""Structured Streaming jobs: incremental ingest and continuously maintained marts.

Every job keeps its progress in a checkpoint folder.  Outputs are written per
micro-batch into a folder named by the batch id, overwriting it: Spark replays a
failed batch with the same id and the same input, so a restart neither loses nor
repeats rows.
"""
