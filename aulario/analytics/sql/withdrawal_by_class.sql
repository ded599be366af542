SELECT anio, jornada, coalesce(class, 'Sin Calificaciones') AS clasificacion_rendimiento,
    count(*) AS students, count(*) FILTER (withdrew) AS withdrawn,
    avg(withdrew::INT) AS withdrawal_rate
FROM student_years LEFT JOIN yearly_classes USING (id_alumno, anio)
WHERE '' NOT IN (id_alumno, anio)
GROUP BY ALL
