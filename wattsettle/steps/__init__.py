"""Individual resettlement steps exposed as standalone queries, for tracing how a value is derived.

Each query runs the same code as the plans over the full source tables, and stops after that step.
"""
