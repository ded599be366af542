SELECT id_alumno, sede, grado, promedio_general,
    count(*) OVER (PARTITION BY sede, grado) AS class_size,
    rank() OVER (PARTITION BY sede, grado ORDER BY promedio_general DESC) AS class_rank,
    rank() OVER (ORDER BY promedio_general DESC) AS network_rank,
    100 * cume_dist() OVER (ORDER BY promedio_general) AS network_percentile
FROM student_results
WHERE promedio_general IS NOT NULL
