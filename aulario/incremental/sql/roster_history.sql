WITH openings AS (
    SELECT *
    FROM roster_rows
    WHERE id_alumno <> ''
    QUALIFY [grado, correo, sede] IS DISTINCT FROM
        lag([grado, correo, sede]) OVER (PARTITION BY id_alumno ORDER BY recibido, fila)
)
SELECT id_alumno, row_number() OVER history AS version_no, grado, correo, sede,
    recibido AS valid_from, lead(recibido) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY id_alumno ORDER BY recibido, fila)
