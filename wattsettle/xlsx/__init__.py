"""Minimal .xlsx support for reading and writing plain values in Spark tasks.

Spark has no workbook data source. Sorting, splitting, type casting and validation are handled by the jobs in
``sinks.workbooks`` and ``sources.workbooks``; these modules only serialize and deserialize rows.
"""

import sys

from pyspark import cloudpickle

# This is the only Python code that executors run. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
