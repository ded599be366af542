SELECT fila, id_alumno, asignatura, materia, nota FROM calificaciones
