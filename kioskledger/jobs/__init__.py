"""Batch jobs. Each publishes its results atomically to an output folder and is safe to rerun."""
