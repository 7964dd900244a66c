"""Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the files that have arrived since its last run with the same `out_dir` and returns the updated
table. There are no watermarks because late data is always accepted. Each micro-batch is reduced to one row per key
before it is merged with stored data. Writes record the batch ID, so replaying a batch after a restart is idempotent.
"""
