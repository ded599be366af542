"""Test file ingestion queries against Python's parsers followed by the reference SQL for landed rows."""

from collections import defaultdict
from datetime import datetime

import pytest

from aulario.plans import queries, steps
from aulario.quality import queries as quality
from aulario.schemas import (
    ENROLLMENT_FIELDS,
    ENROLLMENTS,
    GRADES,
    ROSTER_FIELDS,
    SOURCES,
    STUDENTS,
)
from aulario.streaming.queries import stream_grade_files
from tests.brute_force import FILE_ROW_STRIDE, land_files, read_files
from tests.support import assert_rows_equal, select

EARLIER_CUTOFF = datetime(2025, 1, 1)
FILE_AND_RECORD_NO_SQL = f"fila // {FILE_ROW_STRIDE}, fila % {FILE_ROW_STRIDE}"


@pytest.fixture(scope="module")
def delivered(any_dir) -> str:
    return any_dir


@pytest.fixture(scope="module")
def landed(delivered, tmp_path_factory) -> str:
    return land_files(delivered, tmp_path_factory.mktemp("landed"))


@pytest.fixture(scope="module")
def landed_earlier(delivered, tmp_path_factory) -> str:
    return land_files(delivered, tmp_path_factory.mktemp("earlier"), EARLIER_CUTOFF)


def expected_raw_records(delivered, source, *statuses):
    return [
        (file["archivo_id"], record_no, *record.values())
        for file, parsed in read_files(delivered, source)
        for record_no, record in enumerate(parsed.records, 1)
        if parsed.verdict in statuses
    ]


def test_scans_preserve_raw_values(spark, delivered):
    assert_rows_equal(
        steps.csv_scan(spark, delivered),
        expected_raw_records(delivered, STUDENTS, "ok"),
    )
    assert_rows_equal(
        steps.json_scan(spark, delivered), expected_raw_records(delivered, GRADES, "ok")
    )
    assert_rows_equal(
        steps.xml_scan(spark, delivered),
        expected_raw_records(delivered, ENROLLMENTS, "ok"),
    )
    assert_rows_equal(
        steps.line_block_scan(spark, delivered),
        expected_raw_records(delivered, ENROLLMENTS, "recovered"),
    )
    assert_rows_equal(
        steps.xml_fallback_scan(spark, delivered).drop("route"),
        expected_raw_records(delivered, ENROLLMENTS, "ok", "recovered"),
    )


def test_streamed_grade_files(spark, delivered, landed):
    columns = "lote, asignatura, count(*), count(nota), count(*) FILTER (nota >= 3), avg(nota)"
    expected = select(landed, columns, "clean_grades", "GROUP BY ALL")
    assert_rows_equal(stream_grade_files(spark, delivered), expected)


def test_source_file_validation(spark, delivered):
    expected = [
        (source, file["archivo_id"], file["ruta"], parsed.verdict, len(parsed.records))
        for source in SOURCES
        for file, parsed in read_files(delivered, source)
    ]
    assert_rows_equal(quality.source_file_validation(spark, delivered), expected)


def test_column_drift(spark, delivered):
    arrival_times = defaultdict(list)
    for source in (STUDENTS, GRADES):
        for file, parsed in read_files(delivered, source):
            for name in set(parsed.columns):
                arrival_times[source, name].append(file["recibido"])
    known_columns = {
        STUDENTS: ROSTER_FIELDS,
        GRADES: ("id_alumno", "asignatura", "materia", "periodo", "nota"),
    }
    expected = [
        (
            source,
            name,
            len(times),
            min(times),
            max(times),
            name in known_columns[source],
        )
        for (source, name), times in arrival_times.items()
    ]
    assert_rows_equal(quality.source_column_drift(spark, delivered), expected)
