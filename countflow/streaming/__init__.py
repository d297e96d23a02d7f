"""Structured Streaming ingestion of counter exports and weather reports.

Inputs land as files - one Parquet file per counter export file or weather
report - in a landing folder. Spark's file source never splits a file across
micro-batches, so every batch holds whole export files and per-file
reconciliation inside ``foreachBatch`` is exact whatever the batch boundaries.
Each batch writes its own ``batch_id=`` partition with dynamic partition
overwrite, so a batch replayed after a failure rewrites its own output instead
of appending it twice; the stream's checkpoint records which files are done.
"""
