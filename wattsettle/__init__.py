"""Resettlement of electricity supply contracts on Spark.

For each contract and distributor group (a *slice*), the library compares monthly invoiced amounts
with the amounts that should have been invoiced, adds interest, and stores and exports the results.
"""

__version__ = "0.1.0"
