WITH decision AS (
    SELECT bool_or(parsed_score > 5) AND bool_and(coalesce(parsed_score <= 100, false))
    FROM tidy_grades
)
SELECT fila, parsed_score, if((FROM decision), nota_percent, nota_native) AS nota_auto,
    nota_native, nota_percent
FROM tidy_grades
