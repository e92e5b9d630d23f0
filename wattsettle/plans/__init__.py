"""Lazy DataFrame plans that compute resettlement statements and totals from the source tables.

Each plan takes ``Sources`` and computes all slices at once, identifying each slice by two key columns.
"""
