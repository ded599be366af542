"""Model tests: input features, holdout accuracy, data leakage and determinism."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulario.models import final_term, missing_scores, queries, segments, withdrawal
from aulario.records.landed import Records
from aulario.storage import materialize
from tests.support import assert_rows_equal, create_df, select, collect_tuples


@pytest.fixture(scope="module")
def records(spark, data_dir) -> Records:
    return Records(spark, data_dir)


def to_pandas(df):
    return df.toArrow().to_pandas()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def area_under_roc(score, label) -> float:
    positives, negatives = label.sum(), (~label).sum()
    return (score.rank()[label].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_withdrawal_examples_match_sql(spark, any_dir):
    clauses = "WHERE anio = '2025' AND id_alumno <> ''"
    labels = dict(select(any_dir, "id_alumno, withdrew", "student_years", clauses))
    first_term_clauses = (
        f"{clauses} AND periodo = '1' AND nota IS NOT NULL GROUP BY ALL"
    )
    means = select(any_dir, "id_alumno, avg(nota)", "clean_grades", first_term_clauses)
    predictions_df = queries.withdrawal_prediction(spark, any_dir)
    assert_rows_equal(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        [
            (student_id, mean, labels[student_id])
            for student_id, mean in means
            if student_id in labels
        ],
    )


def test_withdrawal_model_meets_auc_threshold_without_leakage(records):
    def train_and_predict(grades_df, enrollments_df):
        examples_df = materialize(withdrawal.examples(grades_df, enrollments_df))
        model = withdrawal.train(examples_df, "2025")
        return to_pandas(
            withdrawal.predict(examples_df, "2025", model).orderBy("id_alumno")
        )

    predictions_pdf = train_and_predict(records.grades, records.enrollments)
    baseline_auc = area_under_roc(
        -predictions_pdf.first_term_mean, predictions_pdf.withdrawn
    )
    assert (
        area_under_roc(predictions_pdf.probability, predictions_pdf.withdrawn)
        >= baseline_auc - 0.05
    )

    is_target_year = F.col("anio") == "2025"
    masked_pdf = train_and_predict(
        records.grades.where(~is_target_year | (F.col("periodo") == "1")).repartition(
            5
        ),
        records.enrollments.withColumn(
            "estado", F.when(is_target_year, "").otherwise(F.col("estado"))
        ),
    )
    assert list(masked_pdf.probability) == list(predictions_pdf.probability)


def test_final_term_examples_match_sql(spark, any_dir):
    mean_exprs = "avg(nota) FILTER (periodo IN ('1', '2', '3')) AS a, avg(nota) FILTER (periodo = '4') AS b"
    clauses = "WHERE anio = '2025' AND '' NOT IN (id_alumno, asignatura) GROUP BY ALL HAVING a + b >= 0"
    assert_rows_equal(
        queries.final_term_prediction(spark, any_dir)
        .where("predicted BETWEEN 0 AND 5")
        .drop("predicted"),
        select(
            any_dir, f"id_alumno, asignatura, {mean_exprs}", "clean_grades", clauses
        ),
    )


def test_final_term_model_beats_mean_baseline_without_leakage(records):
    def train_and_predict(grades_df):
        examples_df = materialize(final_term.build_examples(grades_df))
        model = final_term.train(examples_df, "2025")
        return to_pandas(
            final_term.predict(examples_df, "2025", model).orderBy(
                "id_alumno", "asignatura"
            )
        )

    predictions_pdf = train_and_predict(records.grades)
    eval_pdf = predictions_pdf.dropna()
    assert len(eval_pdf) >= 2000
    assert rmse(eval_pdf.predicted - eval_pdf.actual) <= 0.98 * rmse(
        eval_pdf.earlier_mean - eval_pdf.actual
    )
    masked_pdf = train_and_predict(
        records.grades.where("anio <> '2025' OR periodo <> '4'").repartition(5)
    )
    assert list(masked_pdf.predicted) == list(predictions_pdf.predicted)


def test_final_term_training_includes_zero_scores(spark):
    ddl = ", ".join(
        [
            "anio string",
            *(f"{name} double" for name in (*final_term.FEATURES, "actual")),
        ]
    )
    model = final_term.train(
        create_df(spark, ddl, [("2024", 3.0, 3.0, 3.0, 3.0, 0.0)] * 5), "2025"
    )
    assert model.intercept == -3


def test_every_missing_and_held_out_score_gets_an_estimate(spark, any_dir):
    columns = (
        "fila, id_alumno, asignatura, if(nota IS NULL, 'missing', 'held_out'), nota"
    )
    assert_rows_equal(
        queries.missing_score_estimates(spark, any_dir)
        .where("estimate BETWEEN 0 AND 5")
        .drop("estimate"),
        select(any_dir, columns, "clean_grades", "WHERE nota IS NULL OR fila % 10 = 0"),
    )


def test_score_estimates_beat_subject_mean_baseline_without_leakage(records):
    estimates_pdf = to_pandas(
        missing_scores.estimate_scores(records.grades).orderBy("fila")
    )
    train_pdf = to_pandas(
        records.grades.where("fila % 10 <> 0").select("asignatura", "nota")
    )
    holdout_pdf = estimates_pdf[estimates_pdf.kind == "held_out"]
    subject_means = train_pdf.groupby("asignatura").nota.mean()
    baseline = holdout_pdf.asignatura.map(subject_means).fillna(train_pdf.nota.mean())
    assert rmse(holdout_pdf.estimate - holdout_pdf.nota) <= 0.9 * rmse(
        baseline - holdout_pdf.nota
    )

    masked_score = F.col("nota") * (F.col("fila") % 10 != 0).cast("int")
    masked_df = missing_scores.estimate_scores(
        records.grades.withColumn("nota", masked_score).repartition(5)
    )
    assert list(to_pandas(masked_df.orderBy("fila")).estimate) == list(
        estimates_pdf.estimate
    )


def test_segment_features_match_sql(spark, any_dir):
    feature_exprs = "id_alumno, avg(nota), stddev_pop(nota), avg((nota < 3)::INT)"
    assert_rows_equal(
        queries.student_segments(spark, any_dir)
        .where("segment BETWEEN 0 AND 4")
        .drop("segment"),
        select(any_dir, feature_exprs, "known_scores", "GROUP BY ALL"),
    )


def test_segments_are_compact_ordered_and_deterministic(records):
    features_df = segments.build_student_features(records.students, records.grades)
    segments_pdf = to_pandas(
        segments.segment_students(features_df).orderBy("id_alumno")
    )
    features_pdf = segments_pdf[list(segments.FEATURES)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = scaled_pdf.groupby(segments_pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.mean_score.is_monotonic_increasing
    )
    sq_distances = np.square(scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        sq_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.35 * np.square(scaled_pdf.to_numpy()).sum()
    )
    rerun_pdf = to_pandas(
        segments.segment_students(features_df.repartition(5)).orderBy("id_alumno")
    )
    assert list(rerun_pdf.segment) == list(segments_pdf.segment)


def test_students_with_identical_features_form_one_segment(spark):
    ddl = "id_alumno string, mean_score double, spread double, fail_share double"
    features_df = create_df(
        spark, ddl, [(student_id, 3.3, 0.1, 0.0) for student_id in "abc"]
    )
    assert (
        collect_tuples(segments.segment_students(features_df).select("segment"))
        == [(0,)] * 3
    )
