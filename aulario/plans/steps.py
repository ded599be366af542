"""Standalone read and write steps of a load, for tracing a record through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario import schemas
from aulario.plans import publish
from aulario.records import files
from aulario.records.landed import Records
from aulario.sinks.catalog import scratch_database
from aulario.sinks.tables import StoredTable
from aulario.sources.deliveries import InputFolders
from aulario.sources.enrollment_xml import LINE_ROUTE, XML_ROUTE
from aulario.sources.verdicts import select_record_rows
from aulario.storage import create_scratch_folder


def _scan(spark: SparkSession, data_dir: str, source: str, *fields: str) -> DataFrame:
    records = select_record_rows(InputFolders.landed(data_dir).expanded(spark, source))
    return records.select("archivo_id", "record_no", *fields)


def _load_raw_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    expanded = InputFolders.landed(data_dir).expanded(spark, source)
    cleaned = files.select_clean_records(
        source, files.clean_expanded_records(source, expanded)
    )
    return cleaned.select("fila.*", "*").drop("fila")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the valid roster files, with missing values as ``''``."""
    return _scan(spark, data_dir, schemas.STUDENTS, *schemas.ROSTER_FIELDS)


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the valid grade files, preserving values as written."""
    return _scan(spark, data_dir, schemas.GRADES, *schemas.GRADE_FIELDS)


def xml_fallback_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw enrollment records, with ``route`` indicating which parser handled each file."""
    return _scan(
        spark, data_dir, schemas.ENROLLMENTS, "route", *schemas.ENROLLMENT_FIELDS
    )


def xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enrollment records from well-formed XML files."""
    return (
        xml_fallback_scan(spark, data_dir)
        .where(F.col("route") == XML_ROUTE)
        .drop("route")
    )


def line_block_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enrollment records that the fallback parser recovered from four-line blocks."""
    return (
        xml_fallback_scan(spark, data_dir)
        .where(F.col("route") == LINE_ROUTE)
        .drop("route")
    )


def load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean students directly from the source files, with extra columns as JSON."""
    return _load_raw_records(spark, data_dir, schemas.STUDENTS).withColumn(
        "extras", F.to_json("extras")
    )


def load_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean grades directly from the source files, with extra keys as JSON."""
    return _load_raw_records(spark, data_dir, schemas.GRADES).withColumn(
        "extras", F.to_json("extras")
    )


def load_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean enrollments directly from the source files."""
    return _load_raw_records(spark, data_dir, schemas.ENROLLMENTS)


def parquet_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned landed grades to a staging table and read them back as a downstream step would."""
    staging_table = StoredTable(create_scratch_folder(spark, "stage"))
    return staging_table.replace(
        Records(spark, data_dir).grades.select(*schemas.GRADE_COLUMNS)
    )


def replace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and final tables from the landed rows, and read the final table by name."""
    database = scratch_database(spark)
    database.register_tables(publish.write_landed(database, Records(spark, data_dir)))
    return database.read(schemas.FINAL_DATASET)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed rows with both report views, and read the student view by name."""
    database = scratch_database(spark)
    publish.publish_landed(database, Records(spark, data_dir))
    return database.read(schemas.STUDENT_VIEW)
