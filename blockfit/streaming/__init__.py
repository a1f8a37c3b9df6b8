"""Structured Streaming jobs: ingest, cleaning, statistics, refits and scoring.

Streams read landed tables with the file source, keep their progress and state
in checkpoints below the session's shared folder, and write to exactly-once
sinks (the file sink's own commit log, or ``foreachBatch`` writes keyed by the
batch id so that a replayed batch overwrites its own output).
"""
