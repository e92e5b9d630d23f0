"""Registry of the library's named queries. Each takes a SparkSession and a directory of source tables."""

from collections.abc import Callable
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wattsettle.analytics import queries as analytics
from wattsettle.audits import queries as audits
from wattsettle.jobs import queries as jobs
from wattsettle.models import queries as models
from wattsettle.plans import queries as plans
from wattsettle.quality import queries as quality
from wattsettle.sources import queries as sources
from wattsettle.steps import linking, selection, summing, values

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    jobs,
    plans,
    quality,
    audits,
    analytics,
    models,
    sources,
    selection,
    linking,
    summing,
    values,
)
