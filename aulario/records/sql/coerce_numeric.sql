SELECT fila, raw_nota, parsed_score FROM tidy_grades
