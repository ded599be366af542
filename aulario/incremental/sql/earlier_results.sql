-- Each student's fields, grades and results as a run on 2025-07-01 would have had them.
WITH students AS (
    SELECT *
    FROM roster_rows
    WHERE recibido < '2025-07-01'
    QUALIFY fila = min(fila) OVER (PARTITION BY id_alumno)
), grades AS (
    SELECT *,
        CASE
            WHEN bool_or(parsed_score > 5) OVER delivery
                AND bool_and(coalesce(parsed_score <= 100, false)) OVER delivery THEN nota_percent
            ELSE nota_native
        END AS nota
    FROM tidy_grades
    WHERE recibido < '2025-07-01'
    WINDOW delivery AS (PARTITION BY lote)
), summaries AS (
    SELECT id_alumno, count(*) AS grade_count,
        round_even(sum((nota * 10)::BIGINT) * 10 / count(nota), 0) / 100 AS mean,
        list(struct_pack(asignatura, periodo, nota) ORDER BY fila) AS grade_list
    FROM grades
    GROUP BY id_alumno
)
SELECT *,
    CASE
        WHEN mean IS NULL THEN 'Sin Calificaciones'
        WHEN mean >= 4.5 THEN 'Destacado'
        WHEN mean >= 4.0 THEN 'Muy Bueno'
        WHEN mean >= 3.5 THEN 'Bueno'
        WHEN mean >= 3.0 THEN 'Regular'
        ELSE 'En Riesgo'
    END AS class
FROM students LEFT JOIN summaries USING (id_alumno)
