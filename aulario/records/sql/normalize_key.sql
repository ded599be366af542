SELECT fila, c.id_alumno AS raw_id, t.id_alumno
FROM calificaciones c JOIN tidy_grades t USING (fila)
