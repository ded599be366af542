"""Helpers for reading landed tables, stored in a data directory as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def received_before(cutoff: str) -> Column:
    """Return a predicate for rows received before ``cutoff``, a UTC date or timestamp."""
    return F.col("recibido") < F.lit(cutoff).cast("timestamp_ntz")
