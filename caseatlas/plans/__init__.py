"""Batch jobs that ingest snapshots, load the daily table and refresh the serving tables."""
