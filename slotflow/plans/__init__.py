"""Batch jobs that read warehouse tables, apply operators and write the results to tables."""
