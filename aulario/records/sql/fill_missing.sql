SELECT coalesce(COLUMNS(* EXCLUDE (fila, recibido)), ''), fila FROM alumnos
