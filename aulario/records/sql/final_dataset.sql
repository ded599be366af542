SELECT id_alumno, nombre, apellido, grado, correo, fecha_nacimiento, sede, anio, estado, jornada,
    promedio_general, nota_minima, nota_maxima, asignaturas_cursadas, aprobadas, reprobadas,
    clasificacion_rendimiento
FROM student_results LEFT JOIN clean_enrollments USING (id_alumno)
