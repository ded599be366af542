SELECT asignatura, count(DISTINCT id_alumno) AS total_estudiantes FROM tidy_grades GROUP BY ALL
