WITH ids AS (
    SELECT id_alumno, s.fila IS NOT NULL AS in_roster,
        coalesce(g.n, 0) AS grade_rows, coalesce(e.n, 0) AS enrollment_rows
    FROM clean_students s
        FULL JOIN (SELECT id_alumno, count(*) AS n FROM tidy_grades GROUP BY ALL) g USING (id_alumno)
        FULL JOIN (SELECT id_alumno, count(*) AS n FROM clean_enrollments GROUP BY ALL) e
            USING (id_alumno)
)
SELECT *,
    (
        SELECT min(s.id_alumno)
        FROM clean_students s
        WHERE NOT ids.in_roster AND lower(s.id_alumno) = lower(ids.id_alumno)
    ) AS suggested_id
FROM ids
WHERE NOT (in_roster AND grade_rows > 0 AND enrollment_rows > 0)
