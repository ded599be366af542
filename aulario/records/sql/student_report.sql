WITH means AS (
    SELECT id_alumno, ((20 * sum(tenths) + count(nota)) // (2 * count(nota))) / 100 AS mean
    FROM decided_grades
    GROUP BY id_alumno
)
SELECT id_alumno, nombre, apellido, correo, estado AS estado_matricula, jornada,
    mean AS promedio_general, nota_minima, nota_maxima,
    coalesce(aprobadas, 0) AS asignaturas_aprobadas,
    coalesce(reprobadas, 0) AS asignaturas_reprobadas
FROM join_summary LEFT JOIN first_enrollments USING (id_alumno) LEFT JOIN means USING (id_alumno)
