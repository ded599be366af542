WITH means AS (
    SELECT id_alumno, asignatura, sum(tenths) / count(*) AS mean
    FROM known_scores
    WHERE '' NOT IN (id_alumno, asignatura)
    GROUP BY ALL
)
SELECT a.asignatura AS subject_a, b.asignatura AS subject_b, count(*) AS students,
    if(count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1, corr(a.mean, b.mean), NULL)
        AS correlation
FROM means a JOIN means b USING (id_alumno)
WHERE a.asignatura < b.asignatura
GROUP BY ALL
HAVING count(*) >= 10
