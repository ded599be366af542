"""Tests for loading and validating settings."""

import math

import pytest

from aulario import Settings


def test_missing_null_and_unknown_keys_preserve_defaults():
    values = {"aprobacion_minima": None, "escala_maxima": 10, "mongo_enabled": False}
    assert Settings.from_mapping(values) == Settings(pass_mark=3.0, top_score=10)


@pytest.mark.parametrize("value", [0, -1.0, math.nan, math.inf, "3.0", True])
@pytest.mark.parametrize("key", ["aprobacion_minima", "escala_maxima"])
def test_score_settings_must_be_finite_positive_numbers(key, value):
    with pytest.raises(ValueError, match="finite positive number"):
        Settings.from_mapping({key: value})


@pytest.mark.parametrize(
    "values",
    [{"modo_escala": "ten"}, {"estricto": "no"}, {"formatos_fecha": "d/M/yyyy"}],
)
def test_rejects_invalid_scale_mode_strict_flag_and_date_formats(values):
    with pytest.raises(ValueError, match="must be"):
        Settings.from_mapping(values)


def test_loads_settings_from_yaml(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "settings.yaml"
    path.write_text(
        "aprobacion_minima: 3.5\nmodo_escala: native\nformatos_fecha: [d/M/yyyy]\n"
    )
    assert Settings.from_yaml(str(path)) == Settings(3.5, 5.0, "native", ("d/M/yyyy",))
