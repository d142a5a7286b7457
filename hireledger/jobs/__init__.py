"""Batch jobs that modify a store: migration, ingest, recovery and publishing."""
