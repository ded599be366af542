-- Every grade after its delivery's scale decision, with the clean score also in whole tenths.
WITH decisions AS (
    SELECT lote,
        bool_or(coalesce(parsed_score > 5, false))
            AND bool_and(coalesce(parsed_score <= 100, false)) AS rescaled
    FROM tidy_grades
    GROUP BY lote
)
SELECT *, if(rescaled, nota_percent, nota_native) AS nota, (nota * 10)::BIGINT AS tenths
FROM tidy_grades JOIN decisions USING (lote)
