"""Small, skewed landing tables of edge-case rows. One hot key covers about a third of each table.

All names, addresses and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aulario.schemas import MONITOR_COLUMNS, RUN_COUNTERS

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_TIMESTAMP_TYPE = pa.timestamp("us")
_MONITOR_SCHEMA = {
    name: _ARROW_TYPES[data_type] for name, data_type in MONITOR_COLUMNS.items()
}


def _text(column_names: str) -> dict:
    return dict.fromkeys(column_names.split(), pa.string())


def _file_table_schema(content_type: pa.DataType) -> dict:
    return {
        "archivo_id": pa.int64(),
        "ruta": pa.string(),
        "contenido": content_type,
        "recibido": _TIMESTAMP_TYPE,
    }


TABLE_SCHEMAS = {
    "alumnos": {
        "fila": pa.int64(),
        **_text("id_alumno nombre apellido grado correo fecha_nacimiento sede"),
        "recibido": _TIMESTAMP_TYPE,
    },
    "calificaciones": {
        "fila": pa.int64(),
        "lote": pa.int64(),
        **_text("id_alumno asignatura materia periodo nota anio observacion"),
        "registrado": _TIMESTAMP_TYPE,
        "recibido": _TIMESTAMP_TYPE,
    },
    "matriculas": {
        "fila": pa.int64(),
        **_text("id_alumno anio estado jornada"),
        "recibido": _TIMESTAMP_TYPE,
    },
    "archivos_alumnos": _file_table_schema(pa.string()),
    "archivos_calificaciones": _file_table_schema(pa.string()),
    "archivos_matriculas": _file_table_schema(pa.binary()),
    "etl_monitor": _MONITOR_SCHEMA,
    "run_metrics": {
        "report_id": pa.int64(),
        **_MONITOR_SCHEMA,
        "output_rows": pa.int64(),
        "recibido": _TIMESTAMP_TYPE,
    },
    "etl_log": {
        "linea_id": pa.int64(),
        **_text("log_path linea"),
        "recibido": _TIMESTAMP_TYPE,
    },
    "parametros": {
        "perfil": pa.string(),
        "aprobacion_minima": pa.float64(),
        "escala_maxima": pa.float64(),
    },
}

ROSTER_FILES = [
    "id_alumno,nombre,apellido,grado,correo,fecha_nacimiento\n007,Ana,NA, 7,,2012-2-30\nS1,Luz\n",
    '\ufeffnombre,id_alumno,sede,id_alumno\r\n"Ro, ""Rí""\r\nsa", S1 ,Norte,X\r\n\r\nEva,S2\r\n',
    'id_alumno,nombre,Anio,año escolar\nS3,d"Or,2020,"a"b\n \n""\nS4," NA",null,x\\\nS1,Otra',
    '"id_alumno"',
    "id_alumno\nS1\nS2\n",
    "ID_ALUMNO,nombre\nS5,Ana\n",
    'id_alumno,nombre\nS6,Ana\nS7,"Ev""a\n',
    "id_alumno,nombre\nS8,Ana\nS9,Eva,\n",
    "codigo\nS8,Ana\n",
    "\n\r\n",
    "",
    "",
    "id_alumno\nS1\nS2\n",
]
GRADE_FILES = [
    '[{"id_alumno": "S1", "asignatura": "Arte", "periodo": 1, "nota": 85},\n'
    ' {"id_alumno": "007", "materia": " Arte ", "periodo": 1.50, "nota": "58.92"}]',
    '{"v": [1, {"calificaciones": 2}], "calificaciones": [{"id_alumno": 7, "materia": true,'
    ' "nota": 4.5e0, "x": {"a": [1.0, "=b="]}}, {}, {"id_alumno": ["S1"], "nota": {"v": 1}}]}',
    '[{"id\\u005falumno": "S\\u0032", "asignatura": "{\\"a\\": 1}", "nota": 1, "nota": 4.25}]',
    '[{"id_alumno": null, "asignatura": "=", "periodo": -0, "nota": null}, {"nota": 90}]',
    '[{"id_alumno": "S3", "asignatura": "Arte", "nota": 101}, {"id_alumno": "S3", "nota": -1}]',
    '[{"id_alumno": "S1", "asignatura": "Arte", "nota": 3}] []',
    '[{"id_alumno": "S1", "asignatura": "Arte", "nota": 3}], "end": null} ',
    '[{"id_alumno": "S1", "asignatura": "Arte", "nota": NaN}]',
    '[{"id_alumno": "S1", "asignatura": "Arte", "nota": 03}]',
    '[{"id_alumno": "S1", "asignatura": "Arte", "nota": 3}, null]',
    '[{"id_alumno": "S1", "asignatura": "Arte", "nota": 3}, 4]',
    '[{"id_alumno": "S1", "asignatura": "Arte", "nota": 3}, {"id_alumno": "S',
    "[{'id_alumno': 'S1', 'asignatura': 'Arte', 'nota': 3}]",
    '{"id_alumno": ["S1"], "asignatura": ["Arte"], "nota": [3]}',
    '{"calificaciones": {"id_alumno": "S1", "asignatura": "Arte", "nota": 3}}',
    '{"Calificaciones": [{"id_alumno": "S1", "asignatura": "Arte", "nota": 3}]}',
    '[{"id_alumno": "S1", "asignatura": "Arte", "Nota": 3, "": 1}]',
    " [ ] ",
    " ",
    "",
]
ENROLLMENT_FILES = [
    b'<?xml version="1.0" encoding="UTF-8"?><m><g><matricula><id_alumno> S1\xff </id_alumno>'
    b"<anio>2024</anio><anio>1999</anio><x><estado>No</estado></x><jornada><![CDATA[<M>]]></jornada>"
    b"</matricula></g><!-- <matricula/> --><matricula><id_alumno>S&#49;</id_alumno>"
    b"<estado>A &amp; \xef\xbf\xbd</estado><matricula/></matricula></m>",
    b"\xef\xbb\xbf<m><matricula><id_alumno>007</id_alumno></matricula></m>",
    b"<matricula><id_alumno>S2</id_alumno></matricula>",
    b"<m><matricula><id_alumno>S2</id_alumno></matricula><matricula>",
    b"<m><matricula><id_alumno>S2 & S3</id_alumno></matricula></m>",
    b"<m>\nS2\n2025\nActiva\nT\n</m>",
    "# título\r\nS3\u20282024\x85 Activa\u00a0\r\n\r\nM\n"
    "S4\n2024\nS9\n2025\nActiva\nT\nS1\n2024\n".encode(),
    b"S-1\n2024\n2025\nActiva\nM\nS\xfe1\n20245\nActiva\nM",
    b"\xff\xfe",
    b"",
]
EDGE_CASE_LOG_LINES = [
    "",
    "[]",
    "null",
    "proceso interrumpido",
    "{}",
    ' {\n"event": "export_done", "ts": null, "detalle": {"ts": null, "n": 1.0}}\t',
    '{"run_id": "r1", "status": "OK"} {}',
    '{"run_id": "r1", "status": "O',
    '{"run_id": 12, "status": "OK", "final_rows": "5", "output_rows": 6}',
    '{"run_id": "", "status": "OK", "final_rows": 5.0, "linea_id": "x", "ts": null}',
    '{"run_id": "r2", "msg": null, "message": "caída \\"total\\"", "duration_s": "3", "ts": 7}',
    '{"run_id": "r3", "status": "OK", "event": "export_done", "duration_s": 3, "output_rows": -4}',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all landing tables as Parquet and return the directory. Those missing from ``tables`` are empty."""
    for name, columns in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _RowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, hot_value, typical_values, edge_cases=(None,)):
        """Sample ``hot_value`` with probability 1/3, an edge case with 1/6, and a typical value otherwise."""
        return self.random.choice(
            self.random.choices([[hot_value], edge_cases, typical_values], [2, 1, 3])[0]
        )

    def student(self, num_students: int = 24):
        ids = [f"S{number}" for number in range(num_students)]
        return self.pick(
            "S1", ids, [None, "", " \t", "s2", "\u00a0S3\x1f", "S4\u3000", "Ñ𝒳"]
        )

    def year(self):
        return self.pick(
            "2025", ["2022", "2024", "2025"], [None, "24", " 2023", "２０２４"]
        )

    def moment(self) -> datetime:
        random_ts = datetime(2023, 6, 1) + timedelta(
            microseconds=self.random.randrange(8 * 10**13)
        )
        edge_cases = [
            datetime(2025, 3, 9, 2, 30),
            datetime(2024, 1, 1),
            datetime(1969, 12, 28, 23, 59),
        ]
        return self.pick(datetime(2025, 1, 1), [random_ts], edge_cases)

    def roster_row(self) -> dict:
        invalid_dates = [
            None,
            " ",
            "2013-02-30",
            "0000-01-01",
            "2012-3-4 24:00:00",
            "13/1/2012",
            "2012-03",
        ]
        dates = [
            "2012/3/4",
            " 3/4/2012",
            "2012-3-4 7:5:0",
            "1582-10-10",
            "0001-1-1",
            "2012-02-29",
        ]
        emails = [f"p{number}@aula.example" for number in range(40)]
        return {
            "id_alumno": self.student(70),
            "nombre": self.pick(
                "Ana",
                ["ANA", "Aná", "Anna", "An", "Iván"],
                [None, "NA", ' "A",\\\r\nb '],
            ),
            "apellido": self.pick(
                "Paz Rey", ["Paz Reyes", "Pas Rei", "az Re"], [None, "#P\rz", "𝒳az Rey"]
            ),
            "grado": self.pick("7", ["8", "9"], [None, " 7", "07"]),
            "correo": self.pick(None, emails, ["sin correo", " P1@aula.example"]),
            "fecha_nacimiento": self.pick("2012-03-04", dates, invalid_dates),
            "sede": self.pick("Norte", ["Sur", "Este"], [None, " Sur"]),
            "recibido": self.moment(),
        }

    def grade(self) -> dict:
        delivery_id = self.pick(1, range(2, 60), [-5])
        if delivery_id % 3 == 1:
            edge_cases = ["100", "85", "58.92", "-0", "5e1"] + [None, "100.5"] * (
                delivery_id % 2 == 0
            )
            score = self.pick(
                "55", [str(self.random.randrange(10001) / 100)], edge_cases
            )
        else:
            invalid_scores = [
                None,
                " ",
                "4,5",
                "NaN",
                "4.5d",
                "0x1p2",
                "Infinity",
                "٤",
                ".",
                "4.5\n1",
            ]
            edge_cases = [
                "-0.2",
                "-0.0",
                " .5\u00a0",
                "+4.",
                "5.1",
                "1e3",
                "2.95",
                *invalid_scores * (delivery_id % 3 == 0),
            ]
            score = self.pick("2.5", [str(self.random.randrange(101) / 20)], edge_cases)
        subjects = ["Física", "Música", "Álgebra"]
        return {
            "lote": delivery_id,
            "id_alumno": self.student(),
            "asignatura": self.pick(
                "Arte", subjects, [None, " ", "FÍSICA", "Fi\u0301sica", " Arte"]
            ),
            "materia": self.pick(None, ["Ed. Física", "ed.\u00a0 fisica"]),
            "periodo": self.pick("1", "234", [None, "P3", " 4", "1.0"]),
            "nota": score,
            "anio": self.year(),
            "registrado": self.pick(self.moment(), [self.moment()]),
            "recibido": self.moment(),
        }

    def enrollment(self) -> dict:
        return {
            "id_alumno": self.student(30),
            "anio": self.year(),
            "estado": self.pick(
                "Activa",
                ["Activa", "Activa", "Retirada"],
                [None, " Retirada", "activa"],
            ),
            "jornada": self.pick("M", "TTN", [None, "T "]),
            "recibido": self.moment(),
        }

    def run_time(self, hot_value: str) -> str | None:
        offset = timedelta(
            days=self.random.randrange(12), seconds=self.random.randrange(5) * 300
        )
        invalid = [
            None,
            "",
            "pendiente",
            "2025-02-30T00:00:00",
            "2025-03-09 02:30:00",
            f"{hot_value}Z",
        ]
        edge_cases = [
            *invalid,
            f"{hot_value}.5",
            f"{hot_value}.1234567",
            "2025-03-09T24:00:00",
        ]
        return self.pick(
            hot_value, [(datetime(2025, 3, 3, 2, 30) + offset).isoformat()], edge_cases
        )

    def installation(self, edge_cases=(None,)) -> str | None:
        return self.pick(
            "/a/carga.log", ["/a/carga.log", "/b/carga.log", "/c/carga.log"], edge_cases
        )

    def run(self, run_id: str | None) -> dict:
        edge_case_durations = [None, 0.0, -1.5, float("nan"), float("inf")]
        return {
            "run_id": run_id,
            "start_ts": self.run_time("2025-03-09T02:30:00"),
            "end_ts": self.run_time("2025-03-09T02:40:00"),
            "duration_s": self.pick(
                20.0, [self.random.uniform(1, 90)], edge_case_durations
            ),
            "status": self.pick("FAILED", ["OK"], [None, "RUNNING", "ok"]),
            **{name: self.pick(100, [49, 50, 100, 150, 151]) for name in RUN_COUNTERS},
            "log_path": self.installation([None, "/d/carga.log", ""]),
        }

    def run_id(self) -> str | None:
        return self.pick("r7", [f"r{number}" for number in range(100, 200)])

    def log_line(self) -> str:
        ts_field = {"ts": self.run_time("2025-03-09T02:30:00")}
        if self.random.random() < 0.4:
            return json.dumps({"event": "export_done", **ts_field})
        return json.dumps(
            {**self.run(self.run_id()), "duration_s": 1.5, "msg": "sí", **ts_field}
        )

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Return ``rows`` with unique, unordered, non-contiguous IDs, which may be negative."""
        row_ids = self.random.sample(range(-50, 10 * len(rows)), len(rows))
        return [{id_column: row_id, **row} for row_id, row in zip(row_ids, rows)]

    def files(self, contents: list) -> list[dict]:
        return [
            {
                "archivo_id": file_id,
                "ruta": f"entrada/{file_id % 4}",
                "contenido": content,
                "recibido": self.moment(),
            }
            for file_id, content in enumerate(contents)
        ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    reports = [
        {
            **factory.run(factory.run_id()),
            "output_rows": 1,
            "recibido": factory.moment(),
        }
        for _ in range(60)
    ]
    reports = factory.numbered("report_id", reports)
    log_rows = [
        {
            "log_path": factory.installation([""]),
            "linea": line,
            "recibido": factory.moment(),
        }
        for line in [*EDGE_CASE_LOG_LINES, *(factory.log_line() for _ in range(150))]
    ]
    profiles = [
        ("base", 3.0, 5.0),
        ("defaults", None, None),
        ("ten", 6.0, 10.0),
        ("uneven", 2.05, 4.25),
        ("zero", 0.0, 5.0),
        ("endless", 3.0, float("inf")),
        ("not_a_number", float("nan"), 5.0),
    ]
    return {
        "alumnos": factory.numbered("fila", [factory.roster_row() for _ in range(240)]),
        "calificaciones": factory.numbered(
            "fila", [factory.grade() for _ in range(900)]
        ),
        "matriculas": factory.numbered(
            "fila", [factory.enrollment() for _ in range(90)]
        ),
        "archivos_alumnos": factory.files(ROSTER_FILES),
        "archivos_calificaciones": factory.files(GRADE_FILES),
        "archivos_matriculas": factory.files(ENROLLMENT_FILES),
        "etl_monitor": [factory.run(f"r{number}") for number in range(150)],
        "run_metrics": reports + reports[:10],
        "etl_log": factory.numbered("linea_id", log_rows),
        "parametros": [
            dict(zip(TABLE_SCHEMAS["parametros"], profile)) for profile in profiles
        ],
    }
