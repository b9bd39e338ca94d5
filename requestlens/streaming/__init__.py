"""Structured Streaming jobs over landing folders that grow one extract at a time.

Every job reads its folder as a file stream, checkpoints its progress, and
writes what each micro-batch contributes under `<out>/<log>/batch_id=N`,
replacing that folder if the batch is replayed after a restart, so each
batch counts exactly once. A reader function resolves the logs into the
job's current result at any moment.
"""
