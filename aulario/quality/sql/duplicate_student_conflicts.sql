SELECT id_alumno, count(*) AS source_rows, min(fila) AS kept_fila,
    count(DISTINCT (nombre, apellido, grado, correo, fecha_nacimiento, sede)) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT nombre) > 1, 'nombre', NULL),
        if(count(DISTINCT apellido) > 1, 'apellido', NULL),
        if(count(DISTINCT grado) > 1, 'grado', NULL),
        if(count(DISTINCT correo) > 1, 'correo', NULL),
        if(count(DISTINCT [fecha_nacimiento]) > 1, 'fecha_nacimiento', NULL),
        if(count(DISTINCT sede) > 1, 'sede', NULL)
    ) AS differing_fields
FROM roster_rows
GROUP BY id_alumno
HAVING count(*) > 1
