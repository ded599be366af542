WITH totals AS (
    SELECT asignatura, count(*) AS taken, count(nota) AS scores, sum(tenths) AS total,
        min(nota) AS lowest, max(nota) AS highest, count(*) FILTER (nota >= 3) AS passed
    FROM decided_grades
    GROUP BY asignatura
)
SELECT asignatura, total_estudiantes,
    ((20 * total + scores) // (2 * scores)) / 100 AS promedio_asignatura,
    lowest AS nota_minima, highest AS nota_maxima,
    passed AS aprobados, scores - passed AS reprobados,
    ((2000 * passed + taken) // (2 * taken)) / 10 AS porcentaje_aprobacion
FROM totals JOIN distinct_students USING (asignatura)
