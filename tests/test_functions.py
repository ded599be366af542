"""Edge-case tests for column functions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aulario.functions import scores, text, times
from tests.support import evaluate_column_function, create_df, collect_tuples


def test_strip_matches_python_on_unicode_characters(spark):
    characters = [chr(code_point) for code_point in (*range(0x3100), 0xFEFF, 0x1D4B3)]
    values = [
        "",
        *characters,
        *(template.format(c) for c in characters for template in ("{}a b", "a b{}")),
    ]
    assert evaluate_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]


def test_normalize_key_returns_stripped_non_null_strings(spark):
    assert evaluate_column_function(
        spark, text.normalize_key, [None, " ", "\ts1 ", "007"]
    ) == ["", "", "s1", "007"]
    assert evaluate_column_function(spark, text.normalize_key, [7, None], "int") == [
        "7",
        "",
    ]


def test_fold_spelling_normalizes_case_accents_and_whitespace(spark):
    spellings = ["Educación  Física", "EDUCACIÓN\tFISICA", None]
    assert evaluate_column_function(spark, text.fold_spelling, spellings) == [
        "educacion fisica"
    ] * 2 + [None]


def test_coerce_numeric_accepts_only_decimal_literals(spark):
    valid_cases = {
        "4.5": 4.5,
        " .5\n": 0.5,
        "4.": 4.0,
        "+3.5e0": 3.5,
        "-2E-1": -0.2,
        "1e999": math.inf,
    }
    invalid = [
        "4,5",
        "4.5d",
        "2f",
        "NaN",
        "inf",
        "0x1p2",
        "85%",
        "",
        ".",
        "-",
        "1e",
        "4 5",
        "٤",
        None,
    ]
    assert evaluate_column_function(spark, scores.coerce_numeric, valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate_column_function(spark, scores.coerce_numeric, invalid) == [
        None
    ] * len(invalid)


def test_percentages_are_rounded_twice_with_ties_to_even(spark):
    def convert_to_score(percent):
        return scores.clamp_round(scores.from_percent(percent))

    assert evaluate_column_function(
        spark, convert_to_score, [100.0, 85.0, 75.0, 58.92], "double"
    ) == [5.0, 4.2, 3.8, 3.0]
    values = [hundredths / 100 for hundredths in range(10_001)]
    expected = [round(round(value / 20 * 100) / 100 * 10) / 10 for value in values]
    assert (
        evaluate_column_function(spark, convert_to_score, values, "double") == expected
    )


def test_clamp_round_preserves_null_and_normalizes_negative_zero(spark):
    clamped = evaluate_column_function(
        spark, scores.clamp_round, [None, -0.0, -0.01, 5.04, math.inf], "double"
    )
    assert list(map(str, clamped)) == ["None", "0.0", "0.0", "5.0", "5.0"]


def test_classify_bands_uses_inclusive_lower_bounds(spark):
    expected_bands = {
        4.5: "Destacado",
        4.49: "Muy Bueno",
        4.0: "Muy Bueno",
        3.5: "Bueno",
        3.0: "Regular",
        2.99: "En Riesgo",
        None: "Sin Calificaciones",
    }
    assert evaluate_column_function(
        spark, scores.classify_bands, expected_bands, "double"
    ) == list(expected_bands.values())


def test_equal_scores_have_exactly_zero_variance(spark):
    df = create_df(spark, "nota double", [(0.7,)] * 49)
    assert collect_tuples(
        df.agg(scores.population_variance(), scores.exact_average())
    ) == [(0.0, 0.7)]


def test_normalize_date_returns_iso_date_or_null(spark):
    valid = ["2013-05-02", " 2013-5-2\t", "2013-5-2 23:9:59", "2013/05/2", "5/2/2013"]
    invalid = [
        "2013-02-30",
        "0000-01-01",
        "13-5-2",
        "2013-5",
        "2013-5-2T1:2:3",
        "2013-5-2 1:60:0",
    ]
    invalid += ["31/12/2011", "2013-5/2", "41234", "2013", "２０１３-5-2", "", None]
    assert set(evaluate_column_function(spark, times.normalize_date, valid)) == {
        "2013-05-02"
    }
    assert set(evaluate_column_function(spark, times.normalize_date, invalid)) == {None}
    assert evaluate_column_function(spark, times.normalize_date, ["1/1/0001"]) == [
        "0001-01-01"
    ]


def test_date_formats_are_tried_in_order(spark):
    def parse_day_first(value):
        return times.normalize_date(value, ["d.M.yyyy", "M.d.yyyy"])

    raw_dates = ["2.5.2013", "5.31.2013", "2x5x2013"]
    assert evaluate_column_function(spark, parse_day_first, raw_dates) == [
        "2013-05-02",
        "2013-05-31",
        None,
    ]
    with pytest.raises(ValueError, match="must have yyyy, M and d"):
        times.normalize_date(F.lit(""), ["yy-M-d"])


def test_parse_time_accepts_only_valid_timestamps(spark):
    dst_gap_timestamps = ["2025-03-09T02:30:00", "2025-03-09T02:30:00.25"]
    assert evaluate_column_function(spark, times.parse_time, dst_gap_timestamps) == [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30, 0, 250_000),
    ]
    invalid = [
        "2025-02-30T00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30",
        "2025-03-09T02:30:60",
    ]
    invalid += [
        "2025-03-09T02:30:00" + suffix for suffix in ("Z", ".", ".1234567", "\n")
    ]
    assert set(evaluate_column_function(spark, times.parse_time, invalid)) == {None}


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1, 1, 1, 0, 0, 0, 120),
        datetime(9999, 12, 31),
    ]
    assert evaluate_column_function(
        spark, times.format_time, timestamps, "timestamp_ntz"
    ) == [timestamp.isoformat(timespec="microseconds") for timestamp in timestamps]
    start = F.lit("2025-03-09 01:30:00.000001").cast("timestamp_ntz")
    elapsed = evaluate_column_function(
        spark,
        lambda end: times.seconds_between(start, end),
        timestamps[:1],
        "timestamp_ntz",
    )
    assert elapsed == [3599.999999]
    zoned_timestamps = ["2025-03-09T02:30:00.000007Z"]
    utc_timestamps = evaluate_column_function(
        spark, lambda value: times.to_utc(value.cast("timestamp")), zoned_timestamps
    )
    assert utc_timestamps == [datetime(2025, 3, 9, 2, 30, 0, 7)]
