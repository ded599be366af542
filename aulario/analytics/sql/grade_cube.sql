WITH levelled AS (
    SELECT g.*, coalesce(grado, '') AS grado
    FROM clean_grades g LEFT JOIN clean_students USING (id_alumno)
)
SELECT asignatura, anio, grado, count(*) AS grade_rows, count(DISTINCT id_alumno) AS students,
    avg(nota) AS mean_score, count(*) FILTER (nota >= 3) AS passed,
    count(*) FILTER (nota < 3) AS failed
FROM levelled
GROUP BY CUBE (asignatura, anio, grado)
HAVING count(*) > 0
