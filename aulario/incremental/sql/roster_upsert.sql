WITH winners AS (
    SELECT min(fila) FILTER (recibido < '2024-01-01') AS stored,
        max(fila) FILTER (recibido >= '2024-01-01') AS later
    FROM roster_rows
    GROUP BY id_alumno
)
SELECT r.* EXCLUDE (recibido, bad_date),
    CASE WHEN later IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END
        AS action
FROM winners JOIN roster_rows r ON fila = coalesce(later, stored)
