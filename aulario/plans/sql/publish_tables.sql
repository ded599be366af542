SELECT 'alumnos' AS object_name, count(*) AS row_count, NULL::BIGINT AS passed FROM clean_students
UNION ALL SELECT 'calificaciones', count(*), NULL FROM clean_grades
UNION ALL SELECT 'matriculas', count(*), NULL FROM clean_enrollments
UNION ALL SELECT 'dataset_final', count(*), coalesce(sum(aprobadas), 0)::BIGINT FROM final_dataset
UNION ALL
SELECT 'vista_rendimiento_alumno', count(*), coalesce(sum(asignaturas_aprobadas), 0)::BIGINT
FROM student_report
UNION ALL
SELECT 'vista_rendimiento_asignatura', count(*), coalesce(sum(aprobados), 0)::BIGINT
FROM subject_report
