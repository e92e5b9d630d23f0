"""Reusable DataFrame operators: joins, slice assignment, alignment, ordering, graphs and similarity."""
