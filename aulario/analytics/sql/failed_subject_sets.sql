WITH RECURSIVE failed AS (
    SELECT id_alumno, anio, asignatura
    FROM known_scores
    WHERE '' NOT IN (id_alumno, anio, asignatura)
    GROUP BY ALL
    HAVING sum(tenths) < 30 * count(*)
), all_cases AS (
    SELECT count(DISTINCT (id_alumno, anio)) FROM failed
), frequent(id_alumno, anio, subjects) AS (
    SELECT id_alumno, anio, [asignatura] FROM failed
    UNION ALL
    SELECT id_alumno, anio, list_append(subjects, asignatura) AS longer
    FROM frequent JOIN failed USING (id_alumno, anio)
    WHERE asignatura > subjects[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, (FROM all_cases) / 100)
)
SELECT array_to_string(subjects, '|') AS subjects, len(subjects)::INT AS set_size,
    count(*) AS cases, count(*) / (FROM all_cases) AS support
FROM frequent
WHERE len(subjects) >= 2
GROUP BY frequent.subjects
