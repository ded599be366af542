-- The performance class of each id in each year in which it has a score.
WITH means AS (
    SELECT id_alumno, anio, round_even(sum(tenths) * 10 / count(*), 0) / 100 AS mean
    FROM decided_grades
    WHERE nota IS NOT NULL
    GROUP BY ALL
)
SELECT id_alumno, anio,
    CASE
        WHEN mean IS NULL THEN 'Sin Calificaciones'
        WHEN mean >= 4.5 THEN 'Destacado'
        WHEN mean >= 4.0 THEN 'Muy Bueno'
        WHEN mean >= 3.5 THEN 'Bueno'
        WHEN mean >= 3.0 THEN 'Regular'
        ELSE 'En Riesgo'
    END AS class
FROM means
