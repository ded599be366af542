WITH counted AS (
    SELECT asignatura, count(*) AS grade_rows,
        regexp_replace(lower(strip_accents(asignatura)), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')
            AS folded
    FROM tidy_grades
    WHERE asignatura <> ''
    GROUP BY asignatura
)
SELECT *,
    first(asignatura) OVER (PARTITION BY folded ORDER BY grade_rows DESC, asignatura) AS standard,
    count(*) OVER (PARTITION BY folded) AS spellings
FROM counted
