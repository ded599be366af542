WITH terms AS (
    SELECT *, anio::INT * 4 + periodo::INT AS term,
        max(term) OVER (PARTITION BY id_alumno) AS last_term
    FROM student_term_trend
), failing AS (
    SELECT *, term - rank() OVER (PARTITION BY id_alumno ORDER BY term) AS streak
    FROM terms
    WHERE term_mean < 3
)
SELECT id_alumno, arg_min(anio, term) AS start_anio, arg_min(periodo, term) AS start_periodo,
    arg_max(anio, term) AS end_anio, arg_max(periodo, term) AS end_periodo, count(*) AS terms,
    min(term_mean) AS lowest_mean, max(term) = max(last_term) AS ongoing
FROM failing
GROUP BY id_alumno, streak
HAVING count(*) >= 2
