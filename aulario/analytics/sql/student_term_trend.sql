WITH terms AS (
    SELECT id_alumno, anio, periodo, count(*) AS scores, sum(tenths) AS total,
        round_even(sum(tenths) * 10 / count(*), 0) AS hundredths
    FROM known_scores
    WHERE regexp_full_match(anio, '\d{4}') AND periodo IN ('1', '2', '3', '4')
    GROUP BY ALL
)
SELECT id_alumno, anio, periodo, scores, hundredths / 100 AS term_mean,
    round_even(sum(total) OVER so_far * 10 / sum(scores) OVER so_far, 0) / 100 AS running_mean,
    (hundredths - lag(hundredths) OVER so_far) / 100 AS mean_change
FROM terms
WINDOW so_far AS (PARTITION BY id_alumno ORDER BY anio, periodo)
