-- Each student's first enrollment, with their number of enrollments.
SELECT *, count(*) OVER (PARTITION BY id_alumno) AS enrollments
FROM clean_enrollments
QUALIFY fila = min(fila) OVER (PARTITION BY id_alumno)
