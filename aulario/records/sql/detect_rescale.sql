SELECT fila, lote, rescaled, if(rescaled, from_percent, parsed_score) AS score FROM decided_grades
