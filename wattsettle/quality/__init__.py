"""Data quality checks that validate tables, uploads and statements before use."""
