SELECT fila, id_alumno, nota, count(*) OVER everyone AS peers,
    CASE
        WHEN min(nota) OVER everyone < max(nota) OVER everyone
            THEN 50 + 10 * (nota - avg(nota) OVER everyone) / stddev_pop(nota) OVER everyone
    END AS t_score,
    50 * (rank() OVER rising - 1 + count(*) OVER rising) / peers AS percentile_rank
FROM clean_grades
WHERE nota IS NOT NULL
WINDOW everyone AS (PARTITION BY asignatura, anio, periodo), rising AS (everyone ORDER BY nota)
