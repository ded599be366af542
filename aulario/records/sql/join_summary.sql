SELECT * FROM clean_students LEFT JOIN grade_summary USING (id_alumno)
