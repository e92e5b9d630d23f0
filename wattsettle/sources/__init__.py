"""Readers for source tables, relational databases, workbooks, delivery directories and ad hoc SQL."""
