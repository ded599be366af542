SELECT fila, asignatura FROM tidy_grades
