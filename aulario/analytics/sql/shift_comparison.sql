WITH shifts AS (
    SELECT asignatura, jornada, count(nota) AS n, avg(nota) AS mean,
        var_samp(nota) / count(nota) AS error, min(nota) < max(nota) AS varies
    FROM clean_grades JOIN student_years USING (id_alumno, anio)
    GROUP BY asignatura, jornada
    HAVING count(nota) >= 2
)
SELECT asignatura, m.n AS scores_m, t.n AS scores_t, m.mean AS mean_m, t.mean AS mean_t,
    if(m.varies OR t.varies, round((m.mean - t.mean) / sqrt(m.error + t.error), 4), NULL)
        AS t_statistic
FROM shifts m JOIN shifts t USING (asignatura)
WHERE m.jornada = 'M' AND t.jornada = 'T'
