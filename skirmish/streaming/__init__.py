"""Structured Streaming jobs over the request logs.

Every stream reads the logs as file streams with explicit schemas, keeps its
progress in a checkpoint below the session's checkpoint folder, and writes
through ``foreachBatch`` into logs whose folders are named by batch id, so a
retried batch overwrites its own output and a restart neither loses nor
repeats requests.
"""
