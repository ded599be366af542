"""Queries that train and apply models on the landed data."""

from pyspark.sql import DataFrame, SparkSession

from aulario.models import final_term, missing_scores, segments, withdrawal
from aulario.models.linear import LinearModel
from aulario.records.landed import Records
from aulario.storage import materialize, create_scratch_folder

# Predictions are made for this school year, using models trained on earlier years.
CURRENT_YEAR = "2025"


def withdrawal_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current student's withdrawal probability with a saved model trained on earlier years."""
    records = Records(spark, data_dir)
    model_folder = create_scratch_folder(spark, "model")
    examples_df = materialize(withdrawal.examples(records.grades, records.enrollments))
    withdrawal.train(examples_df, CURRENT_YEAR).save(model_folder)
    return withdrawal.predict(examples_df, CURRENT_YEAR, LinearModel.load(model_folder))


def final_term_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current course's fourth-term score from the first three terms, alongside the actual score."""
    examples_df = materialize(
        final_term.build_examples(Records(spark, data_dir).grades)
    )
    model = final_term.train(examples_df, CURRENT_YEAR)
    return final_term.predict(examples_df, CURRENT_YEAR, model).dropna(
        subset=["actual"]
    )


def missing_score_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing scores, along with held-out scores for evaluation."""
    return missing_scores.estimate_scores(Records(spark, data_dir).grades)


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by mean score, variability and failure rate, instead of fixed classes."""
    records = Records(spark, data_dir)
    return segments.segment_students(
        segments.build_student_features(records.students, records.grades)
    )
