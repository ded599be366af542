SELECT id_alumno, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM tidy_grades
GROUP BY id_alumno
QUALIFY approx_rows * 5000 >= total_rows
