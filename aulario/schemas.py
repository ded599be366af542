"""Table names, field names and code values shared with the schools and the report users."""

STUDENTS = "alumnos"
GRADES = "calificaciones"
ENROLLMENTS = "matriculas"
SOURCES = (STUDENTS, GRADES, ENROLLMENTS)

FINAL_DATASET = "dataset_final"
MONITOR = "etl_monitor"
RUN_REPORTS = "run_metrics"
LOG = "etl_log"
PROFILES = "parametros"

STUDENT_VIEW = "vista_rendimiento_alumno"
SUBJECT_VIEW = "vista_rendimiento_asignatura"

ROSTER_FIELDS = (
    "id_alumno",
    "nombre",
    "apellido",
    "grado",
    "correo",
    "fecha_nacimiento",
)
GRADE_FIELDS = ("id_alumno", "asignatura", "materia", "periodo", "nota")
ENROLLMENT_FIELDS = ("id_alumno", "anio", "estado", "jornada")

# Grade data must include at least one column from each group of aliases.
REQUIRED_GRADE_FIELDS = (("id_alumno",), ("asignatura", "materia"), ("nota",))

# Output columns of the landed tables after cleaning.
STUDENT_COLUMNS = (*ROSTER_FIELDS, "sede", "fila")
GRADE_COLUMNS = ("fila", "lote", "id_alumno", "asignatura", "periodo", "anio", "nota")
ENROLLMENT_COLUMNS = ("fila", *ENROLLMENT_FIELDS)

STUDENT_YEAR = ("id_alumno", "anio")
COURSE = ("id_alumno", "anio", "asignatura")

TERMS = ("1", "2", "3", "4")
ACTIVE = "Activa"
WITHDRAWN = "Retirada"
MORNING = "M"
AFTERNOON = "T"
NIGHT = "N"

RUNNING = "RUNNING"
OK = "OK"
FAILED = "FAILED"

# Schema of the run monitoring table.
MONITOR_COLUMNS = {
    "run_id": "string",
    "start_ts": "string",
    "end_ts": "string",
    "duration_s": "double",
    "status": "string",
    "source_csv_rows": "bigint",
    "source_json_rows": "bigint",
    "source_xml_rows": "bigint",
    "clean_rows_alumnos": "bigint",
    "clean_rows_califs": "bigint",
    "clean_rows_matriculas": "bigint",
    "final_rows": "bigint",
    "errors_count": "bigint",
    "warns_count": "bigint",
    "notes_out_of_range": "bigint",
    "mongo_docs_prepared": "bigint",
    "log_path": "string",
}
RUN_COUNTERS = tuple(
    name for name, dtype in MONITOR_COLUMNS.items() if dtype == "bigint"
)
