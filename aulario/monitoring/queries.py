"""Queries that maintain the monitor table and event log and report on each installation's runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.monitoring import health
from aulario.operators import keyed
from aulario.schemas import LOG, MONITOR, RUN_REPORTS
from aulario.sinks.tables import StoredTable
from aulario.sources.landed import read_table, received_before
from aulario.storage import materialize, create_scratch_folder

# Arrival date cutoff between the two batches appended to the log.
LOG_CUTOFF = "2025-11-01"


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily run outcomes, durations and output row counts across all installations."""
    return health.compute_daily_health(read_table(spark, data_dir, MONITOR))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs whose output dropped or spiked relative to the installation's previous seven."""
    return health.find_volume_anomalies(read_table(spark, data_dir, MONITOR))


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an installation had no successful load."""
    return health.missed_days(read_table(spark, data_dir, MONITOR))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs that violate the limit of one active run per installation."""
    return health.find_overlapping_runs(read_table(spark, data_dir, MONITOR))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into incidents and report the time to recovery."""
    return health.find_failure_incidents(read_table(spark, data_dir, MONITOR))


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model run duration as a function of input size and flag runs that were much slower than expected."""
    return health.fit_duration_model(read_table(spark, data_dir, MONITOR))
