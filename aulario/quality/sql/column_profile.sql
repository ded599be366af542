WITH cells AS (
    SELECT 'alumnos' AS source, column_name, value
    FROM alumnos UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (fila, recibido)))
    UNION ALL
    SELECT 'calificaciones', column_name, value
    FROM calificaciones UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (* EXCLUDE (fila, lote, registrado, recibido))
    )
    UNION ALL
    SELECT 'matriculas', column_name, value
    FROM matriculas UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (fila, recibido)))
), tops AS (
    SELECT source, column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY source, column_name, value
    QUALIFY row_number() OVER (PARTITION BY source, column_name ORDER BY count(*) DESC, value) = 1
), counts AS (
    SELECT source, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(*) FILTER (stripped = '') AS blank_count,
        count(*) FILTER (stripped NOT IN ('', value)) AS padded_count,
        count(DISTINCT value) AS distinct_count, max(length(value)) AS max_length
    FROM (SELECT *, trim(value, (FROM white_space)) AS stripped FROM cells)
    GROUP BY ALL
)
SELECT counts.*, top_value, coalesce(top_count, 0) AS top_count
FROM counts LEFT JOIN tops USING (source, column_name)
