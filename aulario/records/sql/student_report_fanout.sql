SELECT r.* REPLACE (
    asignaturas_aprobadas * coalesce(enrollments, 1) AS asignaturas_aprobadas,
    asignaturas_reprobadas * coalesce(enrollments, 1) AS asignaturas_reprobadas
)
FROM student_report r LEFT JOIN first_enrollments USING (id_alumno)
