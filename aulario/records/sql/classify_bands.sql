SELECT id_alumno, promedio_general,
    CASE
        WHEN promedio_general IS NULL THEN 'Sin Calificaciones'
        WHEN promedio_general >= 4.5 THEN 'Destacado'
        WHEN promedio_general >= 4.0 THEN 'Muy Bueno'
        WHEN promedio_general >= 3.5 THEN 'Bueno'
        WHEN promedio_general >= 3.0 THEN 'Regular'
        ELSE 'En Riesgo'
    END AS clasificacion_rendimiento
FROM grade_summary
