SELECT g.fila, id_alumno, asignatura, periodo, nota_native AS nota, nombre, apellido, correo,
    CASE
        WHEN s.fila IS NULL THEN 'unknown_student'
        WHEN contains(correo, '@') THEN 'email'
        ELSE 'no_email'
    END AS route
FROM tidy_grades g LEFT JOIN clean_students s USING (id_alumno)
WHERE nota_native < 3
