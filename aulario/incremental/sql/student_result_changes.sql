SELECT id_alumno, if(o.fila IS NULL, 'new', 'changed') AS change_type,
    o.mean AS old_mean, n.promedio_general AS new_mean,
    o.grade_count AS old_grades, n.asignaturas_cursadas AS new_grades,
    o.class AS old_class, n.clasificacion_rendimiento AS new_class
FROM student_results n LEFT JOIN earlier_results o USING (id_alumno)
WHERE o.fila IS NULL OR old_mean IS DISTINCT FROM new_mean OR old_grades IS DISTINCT FROM new_grades
