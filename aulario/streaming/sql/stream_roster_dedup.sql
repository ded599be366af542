SELECT *
FROM clean_students
    JOIN (SELECT id_alumno, count(*) AS times_seen FROM roster_rows GROUP BY ALL) USING (id_alumno)
