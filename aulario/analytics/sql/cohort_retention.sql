WITH years AS (
    SELECT *, min(anio) OVER (PARTITION BY id_alumno) AS cohort
    FROM student_years
    WHERE id_alumno <> '' AND regexp_full_match(anio, '\d{4}')
), sizes AS (
    SELECT cohort, count(DISTINCT id_alumno) AS cohort_size FROM years GROUP BY cohort
)
SELECT cohort, anio, cohort_size, count(*) AS enrolled, count(*) FILTER (NOT withdrew) AS retained,
    retained / cohort_size AS retention
FROM years JOIN sizes USING (cohort)
GROUP BY cohort, anio, cohort_size
