"""Reference readers that parse delivered files with Python's standard library to verify the Spark readers.

Each reader returns a file's parse status, column names and raw records.
"""

import csv
import io
import json
from collections import deque
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from aulario.schemas import ENROLLMENT_FIELDS, GRADE_FIELDS, ROSTER_FIELDS, SOURCES
from aulario.sources.roster_csv import MISSING_MARKERS
from tests.odd_tables import write_tables

# A record's ``fila`` is its file id times this stride, plus its row number within the file.
FILE_ROW_STRIDE = 10**6


class ParsedFile(NamedTuple):
    verdict: str
    columns: list[str] = []
    records: list[dict] = []
    extras: list[dict] = []


def read_roster(text: str) -> ParsedFile:
    # Append a sentinel line to detect an unclosed quote, which would consume it.
    buffer = io.StringIO(text.removeprefix("\ufeff") + "\n\0closing", newline="")
    *lines, last_line = filter(None, csv.reader(buffer))
    header, *rows = lines or [[]]
    if last_line != ["\0closing"] or any(len(row) > len(header) for row in rows):
        return ParsedFile("malformed")
    if "id_alumno" not in header:
        return ParsedFile("missing_column", header)
    records, extras = [], []
    for row in rows:
        padded = ["" if value in MISSING_MARKERS else value for value in row] + [
            ""
        ] * len(header)
        fields = {name: padded[header.index(name)] for name in header}
        records.append({name: fields.get(name, "") for name in ROSTER_FIELDS})
        extras.append(
            {name: value for name, value in fields.items() if name not in ROSTER_FIELDS}
        )
    return ParsedFile("ok", header, records, extras)


def parse_strict_json(text: str):
    """Parse JSON, keeping numbers as their original strings. Raise ``ValueError`` on invalid input."""
    return json.loads(text, parse_int=str, parse_float=str, parse_constant=int)


def scalar_text(value) -> str | None:
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def read_grades(text: str) -> ParsedFile:
    try:
        payload = parse_strict_json(text)
    except ValueError:
        return ParsedFile("malformed")
    objects = payload.get("calificaciones") if isinstance(payload, dict) else payload
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return ParsedFile("malformed")
    keys = list({key: None for item in objects for key in item})
    if not (
        {"id_alumno", "nota"} <= set(keys) and {"asignatura", "materia"} & set(keys)
    ):
        return ParsedFile("missing_column", keys)
    records = [
        {name: scalar_text(item.get(name)) for name in GRADE_FIELDS} for item in objects
    ]
    extras = [
        {key: scalar_text(item[key]) for key in item if key not in GRADE_FIELDS}
        for item in objects
    ]
    return ParsedFile("ok", keys, records, extras)


def _child_text(element: minidom.Element, name: str) -> str:
    for child in element.childNodes:
        if child.nodeName == name:
            return "".join(
                node.data for node in child.childNodes if isinstance(node, minidom.Text)
            )
    return ""


def read_enrollments(data: bytes) -> ParsedFile:
    text = data.decode(errors="ignore")
    try:
        elements = minidom.parseString(text).documentElement.getElementsByTagName(
            "matricula"
        )
    except ExpatError:
        elements = []
    if elements:
        records = [
            {name: _child_text(element, name) for name in ENROLLMENT_FIELDS}
            for element in elements
        ]
        return ParsedFile("ok", [], records)
    records, window = [], deque(maxlen=4)
    for line in filter(None, map(str.strip, text.splitlines())):
        window.append(line)
        if len(window) == 4:
            student_id, year = window[0], window[1]
            if (
                student_id.isascii()
                and student_id.isalnum()
                and len(year) == 4
                and year.isdecimal()
            ):
                records.append(dict(zip(ENROLLMENT_FIELDS, window)))
                window.clear()
    return ParsedFile("recovered" if records else "unreadable", [], records)


def read_file(source: str, content: str | bytes) -> ParsedFile:
    reader = dict(zip(SOURCES, (read_roster, read_grades, read_enrollments)))[source]
    return reader(content) if content else ParsedFile("empty")


def read_files(
    data_dir: str, source: str, cutoff: datetime = datetime.max
) -> list[tuple[dict, ParsedFile]]:
    files = pq.read_table(f"{data_dir}/archivos_{source}.parquet").to_pylist()
    return [
        (file, read_file(source, file["contenido"]))
        for file in files
        if file["recibido"] < cutoff
    ]


def land_files(data_dir: str, output_dir: Path, cutoff: datetime = datetime.max) -> str:
    """Write the parsed records to landing tables, one batch per file, as input for SQL queries."""
    tables = {
        source: [
            {
                **record,
                "fila": file["archivo_id"] * FILE_ROW_STRIDE + row_number,
                "lote": file["archivo_id"],
            }
            for file, parsed in read_files(data_dir, source, cutoff)
            for row_number, record in enumerate(parsed.records, 1)
        ]
        for source in SOURCES
    }
    return write_tables(output_dir, tables)
