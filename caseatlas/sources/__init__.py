"""Readers for source snapshots, partitioned directories and the download log."""
