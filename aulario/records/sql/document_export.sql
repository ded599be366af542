SELECT id_alumno AS _id,
    count(g.fila) OVER (PARTITION BY id_alumno ORDER BY g.fila) AS grade_no,
    asignatura, periodo, nota, apellido, fecha_nacimiento, estado, promedio_general,
    clasificacion_rendimiento AS clasificacion
FROM student_results
    LEFT JOIN first_enrollments USING (id_alumno)
    LEFT JOIN clean_grades g USING (id_alumno)
