WITH first_failures AS (
    SELECT id_alumno, anio, fila, asignatura, recibido
    FROM tidy_grades
    WHERE nota_native < 3 AND '' NOT IN (id_alumno, anio, asignatura)
    QUALIFY fila = min(fila) OVER (PARTITION BY id_alumno, anio, asignatura)
)
SELECT * FROM first_failures
QUALIFY row_number() OVER (PARTITION BY id_alumno, anio ORDER BY fila) = 3
