WITH failed AS (
    SELECT id_alumno, asignatura, sum(tenths) / count(*) AS mean
    FROM known_scores
    GROUP BY ALL
    HAVING sum(tenths) < 30 * count(*)
), active AS (
    SELECT id_alumno FROM clean_enrollments GROUP BY id_alumno HAVING arg_max(estado, fila) = 'Activa'
)
SELECT id_alumno, sede, correo, promedio_general, count(*) AS failed_count,
    list(asignatura ORDER BY mean, asignatura) AS failed_subjects
FROM student_results JOIN active USING (id_alumno) JOIN failed USING (id_alumno)
WHERE clasificacion_rendimiento = 'En Riesgo'
GROUP BY ALL
