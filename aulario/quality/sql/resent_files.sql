WITH files AS (
    SELECT 'alumnos' AS source, archivo_id, ruta, encode(contenido) AS bytes FROM archivos_alumnos
    UNION ALL
    SELECT 'calificaciones', archivo_id, ruta, encode(contenido) FROM archivos_calificaciones
    UNION ALL
    SELECT 'matriculas', archivo_id, ruta, contenido FROM archivos_matriculas
)
SELECT source, archivo_id, first(archivo_id) OVER copies AS original_id,
    ruta = first(ruta) OVER copies AS same_path, octet_length(bytes) AS size_bytes
FROM files
WHERE octet_length(bytes) > 0
WINDOW copies AS (PARTITION BY source, bytes ORDER BY archivo_id)
QUALIFY archivo_id <> original_id
