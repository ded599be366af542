WITH scored AS (
    SELECT *, count(*) OVER (PARTITION BY asignatura, anio, nota) AS frequency
    FROM clean_grades
    WHERE nota IS NOT NULL
)
SELECT asignatura, anio, count(*) AS scores,
    quantile_cont(nota, 0.25) AS q1, quantile_cont(nota, 0.5) AS q2, quantile_cont(nota, 0.75) AS q3,
    first(nota ORDER BY frequency DESC, nota) AS mode_score,
    count(*) FILTER (floor(nota) = 0) AS band_0, count(*) FILTER (floor(nota) = 1) AS band_1,
    count(*) FILTER (floor(nota) = 2) AS band_2, count(*) FILTER (floor(nota) = 3) AS band_3,
    count(*) FILTER (nota >= 4) AS band_4
FROM scored
GROUP BY ALL
