"""Streaming jobs that incrementally update a keyed table as Parquet files arrive.

Each call processes all available files in micro-batches and returns the current table. Calling it
again with the same ``output`` resumes from the checkpoint and reads only new files. No watermark
is set, so late rows are never dropped. Existing rows are not recomputed when thresholds or static
tables change; use a new ``output`` to reprocess them.
"""
