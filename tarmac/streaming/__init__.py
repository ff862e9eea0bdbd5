"""Structured Streaming jobs over landing files (Parquet files of landing rows).

Every job keeps its progress in a checkpoint folder and writes through
`foreachBatch` into `BatchSink` folders, whose commit log makes a replayed
micro-batch a no-op: after a restart each line is applied exactly once.
"""
