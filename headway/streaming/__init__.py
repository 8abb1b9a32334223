"""Structured Streaming versions of the incremental jobs.

Each job keeps its state in a checkpoint folder, so a restarted query resumes
where it stopped, and writes every micro-batch idempotently (a replayed batch
overwrites its own output), so results are exact after a restart.
"""
