"""Entry points that run the quality checks on a folder of raw tables with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tallyplate.quality import audit, profiling, restatements
from tallyplate.sources import Tables


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned ids, whose rows an inner join would silently drop."""
    return profiling.unmatched_references(Tables(spark, data_dir))


def sample_deliveries_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 deliveries per courier, with weights."""
    return audit.sample_deliveries(Tables(spark, data_dir).runner_orders)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many previously reported values the corrected rules restate, and by how much."""
    return restatements.rule_change_impact(Tables(spark, data_dir))
