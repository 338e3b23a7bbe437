"""Batch jobs that change the warehouse: ingestion, loads, publishing and maintenance."""
