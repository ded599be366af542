SELECT s.id_alumno, a.nombre, a.apellido, a.grado, a.correo, a.fecha_nacimiento, a.sede, fila
FROM alumnos a JOIN clean_students s USING (fila)
