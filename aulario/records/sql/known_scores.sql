-- The grades that have a score and belong to a student in the roster.
SELECT * FROM decided_grades SEMI JOIN clean_students USING (id_alumno) WHERE nota IS NOT NULL
