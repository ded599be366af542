SELECT lote, count(*) AS grade_rows, count(*) - count(parsed_score) AS null_scores,
    count(*) FILTER (parsed_score > 5) AS above_five, rescaled,
    count(*) FILTER (nota >= 3) AS passed, count(*) FILTER (nota_native >= 3) AS passed_unscaled,
    CASE
        WHEN rescaled AND above_five < count(parsed_score) / 2 THEN 'crushed'
        WHEN NOT rescaled AND above_five > count(parsed_score) / 2 THEN 'clamped'
        ELSE 'none'
    END AS finding
FROM decided_grades
GROUP BY lote, rescaled
