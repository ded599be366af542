-- Each student's year, with the first row's shift and whether any row is a withdrawal.
SELECT id_alumno, anio, arg_min(jornada, fila) AS jornada, bool_or(estado = 'Retirada') AS withdrew
FROM clean_enrollments
GROUP BY ALL
