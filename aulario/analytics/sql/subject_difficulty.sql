WITH RECURSIVE scored AS (
    SELECT id_alumno, asignatura, nota FROM known_scores WHERE '' NOT IN (id_alumno, asignatura)
), levels(iteration, asignatura, level) AS (
    SELECT DISTINCT 0, asignatura, avg(nota) OVER () FROM scored
    UNION ALL
    SELECT iteration + 1, asignatura, avg(nota - ability)
    FROM (
        SELECT *, avg(nota - level) OVER (PARTITION BY id_alumno) AS ability
        FROM scored JOIN levels USING (asignatura)
        WHERE iteration < 10
    )
    GROUP BY ALL
)
SELECT asignatura, count(*) AS scores, avg(nota) AS raw_mean, max(level) AS adjusted_mean
FROM scored JOIN levels USING (asignatura)
WHERE iteration = 10
GROUP BY asignatura
