"""Streaming jobs that update their results incrementally as files arrive.

Each job reads ``inbox`` in micro-batches of ``files_per_batch`` files and stops once all available
files are processed, unless ``follow`` is set. Without an inbox, it replays the table stored in
``source`` to backfill history. The checkpoint and tables are stored in ``output``, so restarting
with the same folder resumes from the checkpoint.

Watermarks are not used, because late-arriving rows must never be dropped.
"""
