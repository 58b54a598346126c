"""Structured Streaming jobs: continuous Bronze ingest, Silver merge, alerts and counts.

Every job reads its source table as a file stream, keeps its progress and
state in a checkpoint folder, and writes each micro-batch idempotently (keyed
by the micro-batch id), so a restart after a stop resumes without loss or
duplicates.  ``run_available`` drives a job over what has arrived and stops,
which is how scheduled runs and tests use them.
"""
