"""Value-level data quality checks: invalid values, column profiling and subject spelling variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions import scores
from aulario.functions.text import fold_spelling, is_blank, strip
from aulario.functions.times import normalize_date
from aulario.operators.columns import union_all
from aulario.records import cleaning
from aulario.schemas import ENROLLMENTS, GRADES, STUDENTS
from aulario.settings import DEFAULTS, Settings


def _explode_violations(
    source: str, df: DataFrame, **rules: tuple[Column, str]
) -> DataFrame:
    """Return one row per input row and violated rule. A rule is ``(violation condition, column name)``."""
    violations = F.array(
        *(
            F.when(
                condition,
                F.struct(F.lit(reason).alias("reason"), F.col(name).alias("raw_value")),
            )
            for reason, (condition, name) in rules.items()
        )
    )
    return (
        df.select("fila", F.explode(violations).alias("finding"))
        .where(F.col("finding").isNotNull())
        .select(F.lit(source).alias("source"), "fila", "finding.*")
    )


def find_bad_values(
    roster: DataFrame,
    grades: DataFrame,
    enrollments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every raw value that cleaning drops, nulls or clamps, with the reason."""
    blank_id_rule = (is_blank(F.col("id_alumno")), "id_alumno")
    birth_date = F.col("fecha_nacimiento")
    is_bad_date = normalize_date(
        birth_date, settings.date_formats
    ).isNull() & ~is_blank(birth_date)
    # Join on the row number so that duplicates of a hot id are spread evenly across partitions.
    duplicates = roster.join(
        cleaning.clean_students(roster, settings).select("fila"), "fila", "anti"
    )
    cleaned_grades = cleaning.clean_grades(
        grades.withColumn("raw_id", F.col("id_alumno")), settings
    )
    unclamped = scores.rescale(
        F.col("parsed_score"), F.col("rescaled"), settings.top_score
    )
    return union_all(
        [
            _explode_violations(
                STUDENTS,
                roster,
                blank_id=blank_id_rule,
                bad_date=(is_bad_date, "fecha_nacimiento"),
            ),
            _explode_violations(
                STUDENTS, duplicates, repeated_student=(F.lit(True), "id_alumno")
            ),
            _explode_violations(
                GRADES,
                cleaned_grades,
                blank_id=(F.col("id_alumno") == "", "raw_id"),
                missing_score=(is_blank(F.col("raw_nota")), "raw_nota"),
                bad_score=(cleaning.is_bad_score(), "raw_nota"),
                clamped_score=(
                    scores.is_out_of_range(unclamped, settings.top_score),
                    "raw_nota",
                ),
            ),
            _explode_violations(ENROLLMENTS, enrollments, blank_id=blank_id_rule),
        ]
    )


def _unpivot_text_columns(source: str, df: DataFrame) -> DataFrame:
    """Unpivot string columns, adding a zero-weight row per column so that empty tables are profiled."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], string_columns, "column_name", "value").withColumn(
        "weight", F.lit(1)
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(string_columns)).alias("column_name"), F.lit(0).alias("weight")
    )
    return union_all([unpivoted, placeholders]).withColumn("source", F.lit(source))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every string column in ``tables``, scanning each table once."""
    value, count = F.col("value"), F.col("count")
    stripped = strip(value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value, count)))
    return (
        union_all(_unpivot_text_columns(source, df) for source, df in tables.items())
        .groupBy("source", "column_name", "value")
        .agg(F.sum("weight").alias("count"))
        .groupBy("source", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(stripped == "").alias("blank_count"),
            count_rows_where((stripped != "") & (stripped != value)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(most_frequent["count"]).alias("top_count"),
        )
    )


def find_spelling_variants(grades: DataFrame) -> DataFrame:
    """Map each subject spelling to its most frequent variant, ignoring case and accents."""
    subject = F.col("asignatura")
    grade_rows = F.col("grade_rows")
    variant_window = Window.partitionBy("folded")
    return (
        grades.groupBy(subject)
        .agg(F.count_if(subject != "").alias("grade_rows"))
        .where(grade_rows > 0)
        .withColumn("folded", fold_spelling(subject))
        .withColumn(
            "standard",
            F.min_by(subject, F.struct(-grade_rows, subject)).over(variant_window),
        )
        .withColumn("spellings", F.count("*").over(variant_window))
    )
