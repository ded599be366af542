"""Tests for the cleaning and consolidation rules, using hand-computed expected values."""

import pytest

from aulario import Settings
from aulario.records import cleaning, results
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples

# A single outlier (5.1) causes this delivery to be detected as percentage-scale.
DELIVERY_WITH_OUTLIERS = {
    "S1": [4.5, 4.0, 5.1],
    "S2": [3.2, 2.8],
    "S3": [4.8, 4.1],
    "S4": [-0.2],
    "S5": [3.9],
    "S6": [2.5],
    "S7": [4.6],
    "S8": [4.0, 3.7],
}


def students(spark, *ids):
    return cleaning.clean_students(
        create_df(spark, "fila bigint, id_alumno string", enumerate(ids))
    )


def grades(spark, scores_by_student, settings=Settings(), delivery_col="lote"):
    pairs = [
        (student_id, score)
        for student_id, scores in scores_by_student.items()
        for score in scores
    ]
    rows = [
        (row_id, 1, student_id, "Arte", str(score))
        for row_id, (student_id, score) in enumerate(pairs)
    ]
    ddl = "fila bigint, lote bigint, id_alumno string, materia string, nota string"
    return cleaning.clean_grades(create_df(spark, ddl, rows), settings, delivery_col)


def enrollments(spark, *rows):
    numbered_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    return cleaning.clean_enrollments(
        create_df(spark, "fila bigint, id_alumno string, estado string", numbered_rows)
    )


@pytest.mark.parametrize(
    ("mode", "means", "classes"),
    [
        ("auto", [0.23, 0.15, 0.2, 0.0, 0.2, 0.1, 0.2, 0.2], ["En Riesgo"] * 8),
        (
            "native",
            [4.5, 3.0, 4.45, 0.0, 3.9, 2.5, 4.6, 3.85],
            [
                "Destacado",
                "Regular",
                "Muy Bueno",
                "En Riesgo",
                "Bueno",
                "En Riesgo",
                "Destacado",
                "Bueno",
            ],
        ),
    ],
)
def test_single_outlier_rescales_delivery_unless_scale_is_fixed(
    spark, mode, means, classes
):
    final_df = results.final_dataset(
        students(spark, *DELIVERY_WITH_OUTLIERS),
        grades(spark, DELIVERY_WITH_OUTLIERS, Settings(scale_mode=mode)),
        enrollments(spark),
    )
    actual = collect_tuples(
        final_df.orderBy("id_alumno").select("promedio_general", results.CLASS_COLUMN)
    )
    assert actual == list(zip(means, classes))


@pytest.mark.parametrize("delivery", ["lote", None])
@pytest.mark.parametrize(
    ("settings", "typed", "clean"),
    [
        (Settings(), [100, 85, 75, 58.92], [5.0, 4.2, 3.8, 3.0]),
        (Settings(), [85, 40, ""], [5.0, 5.0, None]),
        (Settings(), [101, 40, -1], [5.0, 5.0, 0.0]),
        (Settings(), [5, 4.25], [5.0, 4.2]),
        (Settings(scale_mode="percent"), [85, 4, ""], [4.2, 0.2, None]),
        (Settings(top_score=10), [9.5, 7], [9.5, 7.0]),
        (Settings(top_score=10), [85, 7], [8.5, 0.7]),
    ],
)
def test_scale_detection_and_rescaling(spark, settings, typed, clean, delivery):
    cleaned_df = grades(spark, {"S1": typed}, settings, delivery)
    assert [row["nota"] for row in collect_dicts(cleaned_df.orderBy("fila"))] == clean


def test_deduplication_keeps_first_row_per_trimmed_id(spark):
    deduplicated_df = students(spark, " S1", "S1", "s1", "", " ", None)
    assert_rows_equal(
        deduplicated_df.select("fila", "id_alumno"), [(0, "S1"), (2, "s1"), (3, "")]
    )


def test_cleaning_is_idempotent(spark, odd_dir):
    roster_df = cleaning.clean_students(
        spark.read.parquet(f"{odd_dir}/alumnos.parquet")
    ).drop("bad_date")
    assert_rows_equal(cleaning.clean_students(roster_df).drop("bad_date"), roster_df)
    enrollments_df = cleaning.clean_enrollments(
        spark.read.parquet(f"{odd_dir}/matriculas.parquet")
    )
    assert_rows_equal(cleaning.clean_enrollments(enrollments_df), enrollments_df)


def test_missing_required_columns_raise_error(spark):
    with pytest.raises(ValueError, match="alumnos lacks required columns: id_alumno"):
        cleaning.clean_students(create_df(spark, "fila bigint, nombre string", []))
    with pytest.raises(ValueError, match="id_alumno, asignatura or materia, nota"):
        cleaning.clean_grades(create_df(spark, "fila bigint, lote bigint", []))


def test_join_enrollments_suffixes_conflicting_column_names(spark):
    roster_df = create_df(spark, "id_alumno string, estado string", [("S1", "Soltero")])
    joined_df = results.join_enrollments(
        roster_df, enrollments(spark, ("S1", "Activa"))
    )
    assert collect_tuples(joined_df.select("estado_x", "estado_y")) == [
        ("Soltero", "Activa")
    ]
