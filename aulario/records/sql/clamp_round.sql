SELECT fila, parsed_score, nota_native AS nota FROM tidy_grades
