"""Batch jobs that ingest, stage, clean, audit and publish sales."""
