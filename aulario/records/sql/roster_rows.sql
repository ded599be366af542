-- Every roster row, cleaned.
SELECT t.id_alumno, t.nombre, t.apellido, coalesce(a.grado, '') AS grado, t.correo,
    d.fecha_nacimiento, coalesce(a.sede, '') AS sede, fila, a.recibido,
    d.fecha_nacimiento IS NULL
        AND trim(coalesce(raw_date, ''), (FROM white_space)) <> '' AS bad_date
FROM alumnos a JOIN trim_text t USING (fila) JOIN normalize_date d USING (fila)
