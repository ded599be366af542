SELECT * FROM clean_grades
