"""Query entry points that run the models on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from wattsettle.models import anomalies, forecasts, profiles, suggestions
from wattsettle.sources.tables import read_sources, read_table


def consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawal point's six-month energy forecast alongside the metered actuals."""
    return forecasts.consumption_forecast(read_table(spark, data_dir, "metered"))


def definitive_billing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each slice's definitive amount and required provision from invoices and metering."""
    return forecasts.definitive_billing_forecast(read_sources(spark, data_dir))


def concept_class_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice line with an unknown concept as energy, power or other."""
    return suggestions.concept_class_suggestions(read_sources(spark, data_dir))


def invoice_group_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a distributor group for unassigned invoices, tolerating typos in their names."""
    return suggestions.invoice_group_suggestions(read_sources(spark, data_dir))


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster withdrawal points into four load profiles by their energy share in each daily shift."""
    return profiles.load_profile_clusters(read_table(spark, data_dir, "metered"))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoice lines by how anomalous their quantity, price, timing and text fields are."""
    return anomalies.invoice_anomaly_scores(read_table(spark, data_dir, "invoices"))
