"""Structured Streaming jobs over delivery folders.

Every job reads a folder of Parquet deliveries as a stream, keeps its progress
in a checkpoint folder, and applies each micro-batch with ``foreachBatch`` to
a versioned state table whose commit records the batch id. A batch that is
replayed after a failure is recognised and skipped, so a stop and restart
neither loses nor repeats anything.
"""
