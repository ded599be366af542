"""Compare the file and log readers with Python's parsers on random and deliberately corrupted input.

All test data is synthetic.
"""

import json
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from aulario.schemas import (
    ENROLLMENT_FIELDS,
    ENROLLMENTS,
    GRADE_FIELDS,
    GRADES,
    ROSTER_FIELDS,
    STUDENTS,
)
from aulario.sources import verdicts
from aulario.sources.deliveries import READERS
from tests import odd_tables
from tests.brute_force import read_file
from tests.support import assert_rows_equal, create_df, collect_tuples

FIELDS_BY_SOURCE = {
    STUDENTS: ROSTER_FIELDS,
    GRADES: GRADE_FIELDS,
    ENROLLMENTS: ENROLLMENT_FIELDS,
}
JSON_FRAGMENTS = [
    *'[]{},:"\\= \n\t-+.e0',
    "null",
    "true",
    "1",
    '""',
    '"a"',
    '"end"',
    "\\u00",
    "é",
    "\x0b",
]


def generate_mutations(samples, fragments, count):
    """Yield ``samples``, then ``count`` copies mutated by randomly inserting fragments or deleting substrings."""
    rng = random.Random(7)
    yield from samples
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments) * rng.randint(0, 1)
                + text[offset + rng.randint(0, 3) :]
            )
        yield text


def expanded(spark, source, contents):
    content_type = "binary" if source == ENROLLMENTS else "string"
    files_df = create_df(
        spark, f"archivo_id bigint, contenido {content_type}", enumerate(contents)
    ).repartition(4)
    return READERS[source].expand(
        READERS[source].parse(files_df.withColumn("ruta", F.lit("a")))
    )


def assert_matches_python_reader(spark, source, contents):
    expected = dict(enumerate(read_file(source, content) for content in contents))
    parsed_df = expanded(spark, source, contents)
    actual = dict(
        collect_tuples(
            verdicts.select_file_rows(parsed_df).select("archivo_id", "verdict")
        )
    )
    assert [
        (contents[file_id], actual[file_id])
        for file_id in actual
        if actual[file_id] != expected[file_id].verdict
    ] == []
    assert_rows_equal(
        verdicts.select_record_rows(parsed_df).select(
            "archivo_id", "record_no", *FIELDS_BY_SOURCE[source]
        ),
        (
            (file_id, record_no, *record.values())
            for file_id, parse_result in expected.items()
            for record_no, record in enumerate(parse_result.records, 1)
        ),
    )


def test_corrupted_rosters(spark):
    texts = generate_mutations(
        odd_tables.ROSTER_FILES, [*',"\n \\', '""', "\r\n", "NA", ',"'], 4000
    )
    # Python treats a lone carriage return as a line terminator, but the roster reader treats it as data.
    assert_matches_python_reader(
        spark, STUDENTS, [t for t in texts if "\r" not in t.replace("\r\n", "")]
    )


def test_corrupted_grade_files(spark):
    assert_matches_python_reader(
        spark,
        GRADES,
        list(generate_mutations(odd_tables.GRADE_FILES, JSON_FRAGMENTS, 12000)),
    )


def test_grade_files_with_invalid_structure(spark):
    record = {"id_alumno": "S1", "materia": "Arte", "nota": 3}
    invalid_records = [None, 1, "x", "", True, [], [record], [[]], {}]
    placements = product((0, 1), invalid_records, (0, 2))
    arrays = [
        [record] * before + [invalid_record] + [record] * after
        for before, invalid_record, after in placements
    ]
    payloads = [*invalid_records, record, *arrays]
    envelopes = [
        {"a": payload, "calificaciones": payload, "z": payload} for payload in payloads
    ]
    assert_matches_python_reader(
        spark, GRADES, [json.dumps(payload) for payload in payloads + envelopes]
    )


def test_corrupted_enrollment_files(spark):
    fragments = [
        b"\n",
        b"\r",
        b" ",
        b"\xff",
        b"\xc3",
        b"\x0c",
        b"\x1f",
        b"2024\n",
        b"S7\n",
        b"<",
        b"&",
    ]
    assert_matches_python_reader(
        spark,
        ENROLLMENTS,
        list(generate_mutations(odd_tables.ENROLLMENT_FILES, fragments, 3000)),
    )


@pytest.mark.parametrize("source", FIELDS_BY_SOURCE)
def test_large_files_and_long_values_are_not_truncated(spark, source):
    long_value = 'a "b",\n\\' * 10_000 + "z"
    num_records = 20_000
    escaped_value = long_value.replace('"', '""')
    element = f"<matricula><id_alumno>{long_value}</id_alumno></matricula>"
    content = {
        STUDENTS: "id_alumno\n" + "S1\n" * num_records + f'"{escaped_value}"',
        GRADES: json.dumps(
            [{"materia": "A", "nota": 1}] * num_records + [{"id_alumno": long_value}]
        ),
        ENROLLMENTS: f"<m>{'<matricula/>' * num_records}{element}</m>".encode(),
    }[source]
    last_record = (
        expanded(spark, source, [content])
        .agg(F.max(F.struct("record_no", "id_alumno")))
        .first()
    )
    assert tuple(last_record[0]) == (num_records + 1, long_value)


def test_malicious_files_get_a_verdict_without_failing_the_job(spark):
    def collect_verdicts(source, contents):
        files_df = verdicts.select_file_rows(expanded(spark, source, contents))
        return [
            verdict
            for _, verdict in sorted(
                collect_tuples(files_df.select("archivo_id", "verdict"))
            )
        ]

    xml_template = "<m><matricula><id_alumno>{}</id_alumno></matricula></m>"
    depth = 100_000
    entities = "".join(
        f'<!ENTITY e{level + 1} "' + f"&e{level};" * 10 + '">' for level in range(10)
    )
    xml_documents = [
        '<?xml version="1.0" encoding="no-such-encoding"?>' + xml_template.format("ñ"),
        "<g>" * depth + xml_template.format("S1") + "</g>" * depth,
        f'<!DOCTYPE m [<!ENTITY e0 "ha">{entities}]>' + xml_template.format("&e10;"),
        '<!DOCTYPE m [<!ENTITY e SYSTEM "file:///etc/hostname">]>'
        + xml_template.format("&e;"),
    ]
    assert collect_verdicts(ENROLLMENTS, map(str.encode, xml_documents)) == [
        "ok",
        "ok",
        "unreadable",
        "unreadable",
    ]
    json_documents = [
        "[" * depth,
        '[{"a":' + "[" * depth,
        '["' + '\\"' * depth,
        "[" + "9" * depth,
    ]
    assert collect_verdicts(GRADES, json_documents) == ["malformed"] * 4


def test_extra_columns_and_keys_are_preserved(spark):
    roster_df = expanded(spark, STUDENTS, ["sede,id_alumno,sede,x\nNorte,S1,Sur"])
    grades_df = expanded(
        spark,
        GRADES,
        ['[{"id_alumno":1,"materia":2,"nota":3,"anio":2.50,"x":["=",1.0]}]'],
    )
    assert verdicts.select_record_rows(roster_df).first().extras == {
        "sede": "Norte",
        "x": "",
    }
    assert verdicts.select_record_rows(grades_df).first().extras == {
        "anio": "2.50",
        "x": None,
    }


def test_readers_scale_to_very_wide_files(spark):
    column_names = [f"k{index}" for index in range(200_000)]
    header = ",".join(column_names)
    rosters_df = verdicts.select_record_rows(
        expanded(spark, STUDENTS, [header, f"id_alumno,{header}\nS1,first"])
    )
    assert collect_tuples(rosters_df.select(F.size("extras"), "extras.k0")) == [
        (200_000, "first")
    ]
    records = [
        {"id_alumno": 1, "materia": 1, "nota": 1, name: 1}
        for name in column_names[:20_000]
    ]
    grades_df = verdicts.select_record_rows(
        expanded(spark, GRADES, [json.dumps(records)])
    )
    assert collect_tuples(grades_df.groupBy(F.size("extras")).count()) == [(1, 20_000)]
