WITH arrivals AS (
    SELECT id_alumno, recibido FROM alumnos
    UNION ALL SELECT id_alumno, recibido FROM calificaciones
    UNION ALL SELECT id_alumno, recibido FROM matriculas
), latest AS (
    SELECT trim(coalesce(id_alumno, ''), (FROM white_space)) AS student, max(recibido) AS recibido
    FROM arrivals
    GROUP BY 1
), stored AS (
    SELECT 'alumnos' AS object_name, id_alumno FROM clean_students
    UNION ALL SELECT 'calificaciones', id_alumno FROM clean_grades
    UNION ALL SELECT 'matriculas', id_alumno FROM clean_enrollments
    UNION ALL SELECT 'dataset_final', id_alumno FROM final_dataset
)
SELECT object_name, id_alumno,
    count(*) FILTER (id_alumno = '' OR recibido >= '2024-01-01') AS live_rows,
    count(*) - live_rows AS archived_rows
FROM stored JOIN latest ON id_alumno = student
GROUP BY object_name, id_alumno
