WITH batches AS (
    SELECT lote, year(max(recibido))::INT AS batch FROM calificaciones GROUP BY lote
), latest AS (
    SELECT id_alumno, max(batch) AS last_batch FROM tidy_grades JOIN batches USING (lote) GROUP BY ALL
)
SELECT s.*, clasificacion_rendimiento, last_batch
FROM grade_summary s JOIN classify_bands USING (id_alumno) JOIN latest USING (id_alumno)
