"""Where students stand: classes, ranks, report cards and follow-up lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.scores import AT_RISK, exact_mean, rounded_average
from aulario.functions.text import all_non_empty
from aulario.operators.columns import filter_without_pushdown
from aulario.operators.joins import lookup_join
from aulario.operators.keyed import dedup_keep_first, top_n_per_key
from aulario.operators.percentiles import histogram
from aulario.records import results
from aulario.records.results import CLASS_COLUMN, filter_known_students
from aulario.schemas import ACTIVE, COURSE, TERMS
from aulario.settings import PASS_MARK
from aulario.storage import materialize

MEAN_PERCENTILES = (10, 25, 50, 75, 90)


def compute_class_distribution(student_results: DataFrame) -> DataFrame:
    """The number and share of students in each class, per level, per school and for the network."""
    scope = (
        F.when(F.grouping("sede") == 1, "network")
        .when(F.grouping("grado") == 1, "school")
        .otherwise("level")
    )
    finest = ["sede", "grado", CLASS_COLUMN]
    group_size = F.sum("students").over(Window.partitionBy("scope", "sede", "grado"))
    return (
        student_results.groupingSets(
            [finest, ["sede", CLASS_COLUMN], [CLASS_COLUMN]], *finest
        )
        .agg(scope.alias("scope"), F.count("*").alias("students"))
        .select(
            "scope",
            *finest,
            "students",
            (F.col("students") / group_size).alias("share"),
        )
    )


def rank_students(student_results: DataFrame) -> DataFrame:
    """Each graded student's rank by mean in their school and level, and in the whole network.

    Ranks are read off the counts per rounded mean, so students are never sorted.
    """
    mean = "promedio_general"
    ranked = materialize(
        student_results.select("id_alumno", "sede", "grado", mean).dropna(subset=[mean])
    )
    at_most = F.col("below") + F.col("count")
    rank = F.col("total") - at_most + 1
    in_class = histogram(ranked, ["sede", "grado"], mean).select(
        "sede",
        "grado",
        mean,
        F.col("total").alias("class_size"),
        rank.alias("class_rank"),
    )
    # One row per hundredth of the scale at most: 501 on a scale to 5.
    in_network = histogram(ranked, [], mean).select(
        mean,
        rank.alias("network_rank"),
        (100 * at_most / F.col("total")).alias("network_percentile"),
    )
    standings = in_class.join(F.broadcast(in_network), mean)
    return lookup_join(
        ranked, standings, ["sede", "grado", mean], split_by="id_alumno"
    ).select(
        *ranked.columns,
        "class_size",
        "class_rank",
        "network_rank",
        "network_percentile",
    )


def estimate_mean_quantiles(student_results: DataFrame) -> DataFrame:
    """``MEAN_PERCENTILES`` of the students' means in each level, to a thousandth in rank."""
    shares = [percent / 100 for percent in MEAN_PERCENTILES]
    quantiles = F.arrays_zip(F.lit(list(MEAN_PERCENTILES)).alias("pct"), "approx_mean")
    return (
        student_results.dropna(subset=["promedio_general"])
        .groupBy("grado")
        .agg(
            F.count("*").alias("students"),
            F.percentile_approx("promedio_general", shares, 1_000).alias("approx_mean"),
        )
        .select("grado", "students", F.inline(quantiles))
        .select("grado", "pct", "students", "approx_mean")
    )


def build_report_cards(
    students: DataFrame, grades: DataFrame, pass_mark: float = PASS_MARK
) -> DataFrame:
    """One row per student, year and subject: each term's mean, and the mean of all the year's scores.

    Grades arrive term by term, so a task that summed them as read would hold a card for nearly every row.
    They are first brought together by student, in partitions of even size that split a hot id.
    """
    term_means = (
        rounded_average(F.when(F.col("periodo") == term, F.col("nota"))).alias(
            f"term_{term}"
        )
        for term in TERMS
    )
    # Rebalanced by the id itself, a hot id would be kept in one partition for the sake of the grouping.
    scores = grades.select(
        *COURSE, "periodo", "nota", F.hash("id_alumno").alias("_student")
    )
    cards = (
        scores.hint("rebalance", "_student")
        .groupBy(*COURSE)
        .agg(*term_means, rounded_average().alias("year_mean"))
    )
    return filter_known_students(cards, students).withColumn(
        "passed", F.col("year_mean") >= pass_mark
    )


def build_honor_roll(
    students: DataFrame, grades: DataFrame, places: int = 10, min_scores: int = 3
) -> DataFrame:
    """The best students of each subject and year, among those with enough scores in it."""
    candidates = (
        filter_without_pushdown(grades, all_non_empty(*COURSE))
        .groupBy(*COURSE)
        .agg(F.count("nota").alias("scores"), rounded_average().alias("mean_score"))
        .where(F.col("scores") >= min_scores)
        .join(students.select("id_alumno", "nombre", "apellido"), "id_alumno")
    )
    merit = [F.desc("mean_score"), F.desc("scores"), "id_alumno"]
    return top_n_per_key(
        candidates, ["asignatura", "anio"], merit, places, "place"
    ).select(
        "asignatura",
        "anio",
        "place",
        "id_alumno",
        "nombre",
        "apellido",
        "scores",
        "mean_score",
    )


def find_at_risk_students(
    students: DataFrame,
    grades: DataFrame,
    enrollments: DataFrame,
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    """The students at risk whose last enrollment is active, with their failed subjects, worst first."""
    subject_mean = exact_mean("total_tenths", "scores")
    failed = F.when(subject_mean < pass_mark, F.struct(subject_mean, "asignatura"))
    last = dedup_keep_first(enrollments, ["id_alumno"], F.desc("fila"))
    active = students.join(last.where(F.col("estado") == ACTIVE), "id_alumno", "semi")
    totals = (
        grades.groupBy("id_alumno", "asignatura")
        .agg(*results.grade_totals(pass_mark))
        # Joining first spares gathering the subjects of placeholder ids, which are no student's.
        .join(active, "id_alumno")
        .groupBy("id_alumno", "sede", "correo")
        .agg(
            *results.merged_totals(),
            F.sort_array(F.collect_list(failed))["asignatura"].alias("failed_subjects"),
        )
    )
    return (
        results.with_performance_class(results.with_mean(totals))
        .where(F.col(CLASS_COLUMN) == AT_RISK)
        .select(
            "id_alumno",
            "sede",
            "correo",
            "promedio_general",
            F.size("failed_subjects").cast("bigint").alias("failed_count"),
            "failed_subjects",
        )
    )
