SELECT * EXCLUDE (recibido, bad_date)
FROM roster_rows
QUALIFY fila = min(fila) OVER (PARTITION BY id_alumno)
