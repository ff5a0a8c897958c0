"""Incremental versions of the jobs, on Structured Streaming.

Arriving data are files of ``(path, line)`` rows (or ``(path, content)`` for bitmaps). Each job
reads them with a file stream source, parses each micro-batch with the same loaders as the batch
jobs, and writes through ``foreachBatch`` into tables keyed by the batch id, so a batch replayed
after a restart rewrites its own output instead of adding to it. The checkpoint records which
files each batch took, so a restart neither loses nor repeats input.
"""
