SELECT id_alumno, anio, periodo, asignatura, nota, fila, count(*) OVER same_key AS versions
FROM decided_grades
WHERE nota IS NOT NULL
WINDOW same_key AS (PARTITION BY id_alumno, anio, periodo, asignatura)
QUALIFY row_number() OVER (same_key ORDER BY registrado DESC NULLS LAST, fila DESC) = 1
