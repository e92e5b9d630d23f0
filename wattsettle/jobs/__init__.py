"""Batch jobs that store and export results or modify source tables. Each is safe to rerun after an interruption."""
