WITH members AS (
    SELECT 'level' AS scope, sede, grado, clasificacion_rendimiento FROM student_results
    UNION ALL SELECT 'school', sede, NULL, clasificacion_rendimiento FROM student_results
    UNION ALL SELECT 'network', NULL, NULL, clasificacion_rendimiento FROM student_results
)
SELECT *, students / sum(students) OVER (PARTITION BY scope, sede, grado) AS share
FROM (SELECT *, count(*) AS students FROM members GROUP BY ALL)
