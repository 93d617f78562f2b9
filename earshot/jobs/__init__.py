"""Batch jobs that keep the warehouse tables up to date. Each job is safe to rerun."""
