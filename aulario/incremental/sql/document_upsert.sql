WITH earlier_enrollments AS (
    SELECT id_alumno, [arg_min(struct_pack(anio, estado, jornada), fila)] AS enrollment_list
    FROM clean_enrollments
    WHERE fila IN (SELECT fila FROM matriculas WHERE recibido < '2025-07-01')
    GROUP BY id_alumno
)
SELECT _id,
    CASE
        WHEN o.id_alumno IS NULL THEN 'inserted'
        WHEN perfil IS DISTINCT FROM
                struct_pack(o.id_alumno, nombre, apellido, correo, fecha_nacimiento)
            OR d.matriculas IS DISTINCT FROM coalesce(enrollment_list, [])
            OR d.calificaciones IS DISTINCT FROM coalesce(grade_list, []) THEN 'replaced'
        ELSE 'unchanged'
    END AS action,
    len(d.calificaciones) AS grade_count, d.matriculas[1].estado AS estado,
    resumen_academico.promedio_general
FROM student_documents d
    LEFT JOIN earlier_results o ON o.id_alumno = _id
    LEFT JOIN earlier_enrollments e ON e.id_alumno = _id
