"""Tests for the daily job and its CLI, using folders of synthetic input files."""

import csv
import json
import re
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from aulario import Settings
from aulario.records import files
from aulario.sources.deliveries import InputFolders
from aulario.sources.verdicts import RejectedFilesError
from tests.support import collect_tuples

FILES = {
    "alumnos/a/lista.csv": "id_alumno,nombre,fecha_nacimiento,acudiente\n"
    "007,Íñigo,5/2/2013,Rut\nS2,Eva,ayer,\n",
    "alumnos/b/lista.csv": "id_alumno,nombre,estado\n 007,Otro,x\nS3,Luz,y\n",
    "notas/1.json": '[{"id_alumno": "007", "asignatura": "Arte", "periodo": 1, "nota": 64}]',
    "notas/2.json": '{"calificaciones": [{"id_alumno": "007", "materia": "Arte", "nota": 4.5},'
    ' {"id_alumno": "S2", "materia": "Arte", "nota": "4,5"}]}',
    "matriculas/1.xml": "<m><matricula><id_alumno>007</id_alumno><anio>2024</anio></matricula></m>",
    "matriculas/2.txt": "007\n2025\nActiva\nM\n",
}
MISSING_INPUT_FOLDERS = InputFolders("/nowhere/a", "/nowhere/b", "/nowhere/c")


@pytest.fixture
def inputs(tmp_path) -> InputFolders:
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content, encoding="utf-8")
    return InputFolders(
        *(str(tmp_path / name) for name in ("alumnos", "notas", "matriculas"))
    )


def simulate_cluster_outage(*_):
    raise ConnectionError("made-up outage")


def lines(path: str) -> list[str]:
    part_files = Path(path).glob("part-*")
    return sorted(
        {
            line
            for part_file in part_files
            for line in part_file.read_text(encoding="utf-8").splitlines()
        }
    )


def test_loaders_log_or_raise_on_rejected_files(spark, inputs, caplog):
    semicolon_csv = Path(inputs.students) / "c.csv"
    semicolon_csv.write_text("id_alumno;nombre\nS4;Ana\n")
    assert files.load_students(spark, inputs.students).count() == 3
    assert "c.csv: no column id_alumno" in caplog.text
    for path, settings in (
        (str(semicolon_csv), Settings()),
        (inputs.students, Settings(strict=True)),
    ):
        with pytest.raises(RejectedFilesError, match="no column id_alumno"):
            files.load_students(spark, path, settings)
