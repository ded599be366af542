"""Data quality checks on grades: scale detection, missing scores, arrival lag and audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.scores import looks_like_percent
from aulario.functions.text import all_non_empty
from aulario.functions.times import LATE_AFTER_SECONDS, month_start, seconds_between
from aulario.operators.percentiles import exact_percentiles
from aulario.operators.sampling import stratified_sample
from aulario.records.cleaning import delivery_ceiling, detect_rescale, normalize_score
from aulario.records.enrollment import student_years
from aulario.schemas import COURSE, STUDENT_YEAR, TERMS
from aulario.settings import DEFAULTS, Settings


def audit_scale_decisions(
    tidy_grades: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Return each delivery's detected scale, pass counts with and without it, and a ``finding``.

    The finding is ``crushed`` if a few high outliers caused the delivery to be rescaled as percentages,
    and ``clamped`` if a missing score or a value over 100 prevented real percentages from being
    rescaled. ``extra_aggs`` are additional aggregate expressions computed in the same pass.
    """
    score = F.col("parsed_score")
    rescaled = F.col("rescaled")
    twice_above_count = F.col("above_five") * 2
    scored_count = F.col("grade_rows") - F.col("null_scores")
    finding = (
        F.when(rescaled & (twice_above_count < scored_count), "crushed")
        .when(~rescaled & (twice_above_count > scored_count), "clamped")
        .otherwise("none")
    )
    return (
        tidy_grades.groupBy("lote")
        .agg(
            F.count("*").alias("grade_rows"),
            F.count_if(score.isNull()).alias("null_scores"),
            F.count_if(score > settings.top_score).alias("above_five"),
            looks_like_percent(delivery_ceiling(), settings.top_score).alias(
                "rescaled"
            ),
            *(
                F.count_if(
                    normalize_score(is_percent, settings.top_score)
                    >= settings.pass_mark
                ).alias(name)
                for name, is_percent in (("passed", True), ("passed_unscaled", False))
            ),
            *extra_aggs,
        )
        .withColumn(
            "passed",
            F.when(rescaled, F.col("passed")).otherwise(F.col("passed_unscaled")),
        )
        .withColumn("finding", finding)
    )


def find_missing_terms(tidy_grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return the terms with no score in each course, for enrolled students who haven't withdrawn."""
    has_score = F.col("parsed_score").isNotNull()
    # A term's state is null if it has no rows, false if no score is numeric, and true otherwise.
    term_states = (
        F.struct(
            F.lit(term).alias("periodo"),
            F.max(F.when(F.col("periodo") == term, has_score)).alias("state"),
        )
        for term in TERMS
    )
    active_students = student_years(enrollments).where(
        ~F.col("withdrawn") & all_non_empty(*STUDENT_YEAR)
    )
    state = F.col("state")
    return (
        tidy_grades.groupBy(*COURSE)
        .agg(F.when(all_non_empty("asignatura"), F.array(*term_states)).alias("terms"))
        .join(active_students, list(STUDENT_YEAR), "semi")
        .select(*COURSE, F.inline("terms"))
        .where(state.isNull() | ~state)
        .withColumn(
            "reason", F.when(state.isNull(), "no_record").otherwise("unusable_score")
        )
        .drop("state")
    )


def summarize_arrival_lag(grades: DataFrame) -> DataFrame:
    """Summarize the lag in seconds between grade entry and ingestion, by month of arrival."""
    lag = F.col("lag")
    lags = grades.select(
        "fila",
        month_start(F.col("recibido")).alias("month_start"),
        F.floor(seconds_between(F.col("registrado"), F.col("recibido"))).alias("lag"),
    )
    percentile_by_column = {"median_lag_s": 50, "p95_lag_s": 95}
    percentiles = exact_percentiles(
        lags.where(lag >= 0),
        ["month_start"],
        "lag",
        percentile_by_column,
        row_id="fila",
    )
    count_aggs = {
        "grade_rows": F.count("*"),
        "undated": F.count_if(lag.isNull()),
        "future_dated": F.count_if(lag < 0),
        "late_rows": F.count_if(lag > LATE_AFTER_SECONDS),
    }
    return (
        lags.groupBy("month_start")
        .agg(
            *(expr.alias(name) for name, expr in count_aggs.items()),
            F.max(F.when(lag >= 0, lag)).alias("max_lag_s"),
        )
        .join(percentiles, "month_start", "left")
        .select("month_start", *count_aggs, *percentile_by_column, "max_lag_s")
    )


def sample_grades_for_audit(
    tidy_grades: DataFrame,
    percent: int = 1,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a deterministic sample of grades, stratified by subject, with cleaned and raw scores.

    Only the sampled rows are joined to their delivery's detected scale.
    """
    sample = stratified_sample(
        tidy_grades, ["asignatura"], percent, row_id="fila", seed=seed
    )
    return detect_rescale(sample, settings, whole=tidy_grades).select(
        "fila",
        "id_alumno",
        "asignatura",
        normalize_score(F.col("rescaled"), settings.top_score).alias("nota"),
        "raw_nota",
        F.col("stratum_rows").alias("subject_rows"),
    )
