"""Readers for the roster, grade and enrollment input folders of a load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.functions.times import to_utc
from aulario.operators.columns import union_all
from aulario.schemas import ENROLLMENTS, GRADES, SOURCES, STUDENTS
from aulario.sources import enrollment_xml, grade_json, roster_csv
from aulario.sources.landed import received_before, table_path

READERS = {STUDENTS: roster_csv, GRADES: grade_json, ENROLLMENTS: enrollment_xml}


def expand_files(source: str, files_df: DataFrame) -> DataFrame:
    """Parse a file table for ``source`` into one row per raw record, plus one per file."""
    reader = READERS[source]
    return reader.expand(reader.parse(files_df))


def to_file_table(binary_files_df: DataFrame) -> DataFrame:
    """Convert Spark ``binaryFile`` rows to the file table schema, where paths define source order."""
    return binary_files_df.select(
        F.col("path").alias("archivo_id"),
        F.col("path").alias("ruta"),
        F.col("content").alias("contenido"),
        to_utc(F.col("modificationTime")).alias("recibido"),
    )


def read_unpacked_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (recursively), a file or a glob pattern into a file table.

    Spark lists empty files but returns no rows for them. They are added from the listing with a null
    arrival time, so they are reported like any other unusable file. Hidden files, whose names
    start with ``_`` or ``.``, are ignored.
    """
    binary_files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    listing_df = _list_input_files(binary_files_df)
    if listing_df.isEmpty():
        # This usually means a wrong path or a failed transfer, so don't publish empty tables.
        raise FileNotFoundError(f"there are no files in {path}")
    decoded_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    empty_files_df = (
        listing_df.select(
            F.regexp_replace(decoded_path, r"\A(\w+):///", "$1:/").alias("path")
        )
        .join(binary_files_df.select("path"), "path", "anti")
        .withColumn("content", F.lit("").cast("binary"))
    )
    return to_file_table(union_all([binary_files_df, empty_files_df]))


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without transferring the list out of the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


@dataclass(frozen=True)
class InputFolders:
    """Input paths for the roster, grade and enrollment files.

    Attributes:
        students, grades, enrollments: A folder (read recursively), a file or a glob pattern.
        packed: Whether the paths contain Parquet with one delivered file per row instead of
            individual files. Use this format to load millions of small files.
        cutoff: If given, only files that arrived before this UTC date or time are read.
    """

    students: str
    grades: str
    enrollments: str
    packed: bool = False
    cutoff: str | None = None

    @classmethod
    def landed(cls, data_dir: str, cutoff: str | None = None) -> InputFolders:
        """Return the input paths for the packed file tables in ``data_dir``."""
        paths = (table_path(data_dir, f"archivos_{source}") for source in SOURCES)
        return cls(*paths, packed=True, cutoff=cutoff)

    def files(self, spark: SparkSession, source: str) -> DataFrame:
        """Return one row per file of ``source``, with its full content."""
        path = {
            STUDENTS: self.students,
            GRADES: self.grades,
            ENROLLMENTS: self.enrollments,
        }[source]
        files_df = (
            spark.read.parquet(path)
            if self.packed
            else read_unpacked_files(spark, path)
        )
        return files_df.where(received_before(self.cutoff)) if self.cutoff else files_df

    def parsed(self, spark: SparkSession, source: str) -> DataFrame:
        """Return one row per file of ``source``, with its validation status and parsed records."""
        return READERS[source].parse(self.files(spark, source))

    def expanded(self, spark: SparkSession, source: str) -> DataFrame:
        """Return one row per raw record of ``source``, plus one per file."""
        return expand_files(source, self.files(spark, source))
