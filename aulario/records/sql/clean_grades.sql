SELECT fila, lote, id_alumno, asignatura, periodo, anio, nota FROM decided_grades
