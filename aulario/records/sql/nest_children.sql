WITH nested AS (
    SELECT id_alumno, list(struct_pack(asignatura, periodo, nota) ORDER BY fila) AS grades
    FROM clean_grades
    GROUP BY id_alumno
)
SELECT id_alumno, coalesce(grades, []) AS calificaciones
FROM clean_students LEFT JOIN nested USING (id_alumno)
