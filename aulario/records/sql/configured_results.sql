WITH profiles AS (
    SELECT perfil, coalesce(aprobacion_minima, 3) AS mark, coalesce(escala_maxima, 5) AS top
    FROM parametros
    WHERE isfinite(mark) AND isfinite(top) AND mark > 0 AND top > 0
), scaled AS (
    SELECT perfil, mark, top, id_alumno,
        CASE
            WHEN bool_or(parsed_score > top) OVER delivery
                AND bool_and(coalesce(parsed_score <= 100, false)) OVER delivery
                THEN round_even(parsed_score / (100 / top) * 100, 0) / 100
            ELSE parsed_score
        END AS score
    FROM tidy_grades, profiles
    WINDOW delivery AS (PARTITION BY perfil, lote)
), rounded AS (
    SELECT *, if(score IS NULL, NULL, round_even(least(greatest(score, 0), top) * 10, 0)) AS tenths
    FROM scaled
), summaries AS (
    SELECT perfil, id_alumno,
        round_even(sum(tenths) * 10 / count(tenths), 0) / 100 AS promedio_general,
        count(*) FILTER (tenths / 10 >= mark) AS aprobadas,
        count(*) FILTER (tenths / 10 < mark) AS reprobadas
    FROM rounded
    GROUP BY ALL
)
SELECT perfil, id_alumno, promedio_general, aprobadas, reprobadas,
    CASE
        WHEN promedio_general IS NULL THEN 'Sin Calificaciones'
        WHEN promedio_general >= 4.5 THEN 'Destacado'
        WHEN promedio_general >= 4.0 THEN 'Muy Bueno'
        WHEN promedio_general >= 3.5 THEN 'Bueno'
        WHEN promedio_general >= 3.0 THEN 'Regular'
        ELSE 'En Riesgo'
    END AS clasificacion_rendimiento
FROM (SELECT perfil, id_alumno FROM clean_students, profiles)
    LEFT JOIN summaries USING (perfil, id_alumno)
