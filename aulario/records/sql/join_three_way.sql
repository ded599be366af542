SELECT id_alumno, nombre, apellido, enrollment_fila, e.anio, estado, jornada,
    g.fila AS grade_fila, asignatura, periodo, nota
FROM join_enrollments e LEFT JOIN clean_grades g USING (id_alumno)
