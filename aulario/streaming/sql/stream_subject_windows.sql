SELECT date_trunc('week', registrado)::TIMESTAMP AS window_start, asignatura, count(*) AS grade_rows,
    count(*) - count(parsed_score) AS null_scores,
    count(*) FILTER (parsed_score NOT BETWEEN 0 AND 5) AS out_of_range,
    avg(parsed_score) FILTER (parsed_score BETWEEN 0 AND 5) AS mean_score,
    count(*) FILTER (recibido > registrado + INTERVAL 30 DAY) AS late_rows
FROM tidy_grades
WHERE registrado IS NOT NULL
GROUP BY ALL
