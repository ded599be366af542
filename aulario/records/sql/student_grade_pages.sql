WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY id_alumno ORDER BY fila) + 999) // 1000 AS page
    FROM clean_grades
)
SELECT id_alumno, page, list(struct_pack(asignatura, periodo, nota) ORDER BY fila) AS calificaciones
FROM paged
GROUP BY id_alumno, page
