"""Structured Streaming jobs that update results incrementally as source rows arrive.

Each job takes a ``Sources`` whose incoming tables have been replaced with streaming DataFrames, for example
``src.replace(invoices=read_source_stream(spark, folder, "invoices"))``.

Invoice and billing data can arrive up to a year late and must still be processed, so no job uses a watermark.
Each job stores its checkpoint next to its output and resumes from it when restarted with the same location.
"""
