"""Academic report queries over the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from aulario.analytics import enrollment, progress, reach, scores, students, subjects
from aulario.records.landed import Records
from aulario.sinks.tables import StoredTable
from aulario.storage import create_scratch_folder


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students in each performance class by school and level, with school and network totals."""
    return students.compute_class_distribution(Records(spark, data_dir).results)


def class_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by mean score, within their school and level and across the network."""
    return students.rank_students(Records(spark, data_dir).results)


def approx_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of student means per level, to review the performance class thresholds."""
    return students.estimate_mean_quantiles(Records(spark, data_dir).results)


def term_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report cards with term means and a pass flag per student, year and subject."""
    records = Records(spark, data_dir)
    return students.build_report_cards(records.students, records.grades)


def subject_honor_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students per subject and year."""
    records = Records(spark, data_dir)
    return students.build_honor_roll(records.students, records.grades)


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actively enrolled at-risk students, with contact data and failed subjects, for follow-up."""
    records = Records(spark, data_dir)
    return students.find_at_risk_students(
        records.students, records.grades, records.enrollments
    )


def student_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's term mean, running mean and term-over-term change."""
    records = Records(spark, data_dir)
    return progress.compute_term_trend(records.students, records.grades)


def failing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students below the pass mark for two or more consecutive terms."""
    return progress.find_failing_streaks(student_term_trend(spark, data_dir))


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year student transitions between performance classes."""
    records = Records(spark, data_dir)
    return progress.class_transitions(records.students, records.grades)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student retention by entry cohort and year."""
    return enrollment.cohort_retention(Records(spark, data_dir).enrollments)


def withdrawal_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute withdrawal rates by school year, shift and performance class."""
    records = Records(spark, data_dir)
    return enrollment.withdrawal_rates(records.grades, records.enrollments)


def shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare morning and afternoon mean scores per subject using Welch's t statistic."""
    records = Records(spark, data_dir)
    return enrollment.shift_comparison(records.grades, records.enrollments)


def enrollment_status_at_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each grade to the enrollment status as of its entry time, flagging withdrawals."""
    records = Records(spark, data_dir)
    return enrollment.join_enrollment_as_of_grading(
        records.tidy_grades, records.enrollments
    )


def grade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grade metrics for every combination of subject, year and level, for dashboards."""
    records = Records(spark, data_dir)
    return scores.grade_cube(records.students, records.grades)


def subject_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution per subject and year: quartiles, mode and histogram."""
    return scores.compute_score_distribution(Records(spark, data_dir).grades)


def standardized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each score within its subject, year and term, so that subjects can be compared."""
    return scores.standardized_scores(Records(spark, data_dir).grades)


def subject_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subject's difficulty, adjusted for student ability."""
    records = Records(spark, data_dir)
    return subjects.estimate_subject_difficulty(records.students, records.grades)


def subject_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise subject correlations from students' mean scores."""
    records = Records(spark, data_dir)
    return subjects.compute_subject_correlations(records.students, records.grades)


def failed_subject_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of subjects that are frequently failed together, to plan remedial courses."""
    records = Records(spark, data_dir)
    return subjects.mine_failed_subject_sets(records.students, records.grades)


def approx_subject_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate distinct count of students per subject and year."""
    return reach.estimate_students_per_subject(Records(spark, data_dir).tidy_grades)


def approx_cumulative_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per subject and month, and estimate cumulative distinct students from the sketches."""
    sketches = reach.build_monthly_sketches(Records(spark, data_dir).tidy_grades)
    return reach.students_to_date(
        StoredTable(create_scratch_folder(spark, "sketches")).replace(sketches)
    )
