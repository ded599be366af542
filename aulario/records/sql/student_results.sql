-- Every student with their indicators and class.
SELECT s.*, coalesce(c.clasificacion_rendimiento, 'Sin Calificaciones') AS clasificacion_rendimiento
FROM join_summary s LEFT JOIN classify_bands c USING (id_alumno)
