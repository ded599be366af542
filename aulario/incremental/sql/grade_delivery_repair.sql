WITH contents AS (
    SELECT lote,
        list_sort(list([id_alumno, asignatura, materia, periodo, nota, anio, observacion, registrado::TEXT])) AS content
    FROM calificaciones
    GROUP BY lote
), copies AS (
    SELECT lote, lote > min(lote) OVER (PARTITION BY content) AS is_copy FROM contents
), judged AS (
    SELECT id_alumno, is_copy, nota,
        CASE
            WHEN is_copy THEN NULL
            WHEN finding = 'crushed' THEN nota_native
            WHEN finding = 'clamped' THEN nota_percent
            ELSE nota
        END AS repaired
    FROM decided_grades JOIN copies USING (lote) JOIN scale_decision_audit USING (lote)
), restated AS (
    SELECT id_alumno, count(*) FILTER (is_copy) AS deleted_rows, count(*) FILTER (repaired <> nota) AS changed_scores,
        round_even(sum((repaired * 10)::BIGINT) * 10 / count(repaired), 0) / 100 AS new_mean
    FROM judged
    GROUP BY id_alumno
)
SELECT id_alumno, deleted_rows, changed_scores, promedio_general AS old_mean, new_mean,
    clasificacion_rendimiento AS old_class,
    CASE
        WHEN new_mean IS NULL THEN 'Sin Calificaciones'
        WHEN new_mean >= 4.5 THEN 'Destacado'
        WHEN new_mean >= 4.0 THEN 'Muy Bueno'
        WHEN new_mean >= 3.5 THEN 'Bueno'
        WHEN new_mean >= 3.0 THEN 'Regular'
        ELSE 'En Riesgo'
    END AS new_class
FROM restated JOIN classify_bands USING (id_alumno)
WHERE deleted_rows + changed_scores > 0
