SELECT s.*, anio, estado, jornada, e.fila AS enrollment_fila
FROM clean_students s LEFT JOIN clean_enrollments e USING (id_alumno)
