WITH means AS (
    SELECT id_alumno, asignatura, anio, count(*) AS scores,
        round_even(sum(tenths) * 10 / count(*), 0) / 100 AS mean_score
    FROM known_scores
    WHERE '' NOT IN (id_alumno, asignatura, anio)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT asignatura, anio, (row_number() OVER merit)::INT AS place,
    id_alumno, nombre, apellido, scores, mean_score
FROM means JOIN clean_students USING (id_alumno)
WINDOW merit AS (PARTITION BY asignatura, anio ORDER BY mean_score DESC, scores DESC, id_alumno)
QUALIFY place <= 10
