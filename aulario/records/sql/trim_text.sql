SELECT fila,
    trim(coalesce(id_alumno, ''), (FROM white_space)) AS id_alumno,
    trim(coalesce(nombre, ''), (FROM white_space)) AS nombre,
    trim(coalesce(apellido, ''), (FROM white_space)) AS apellido,
    trim(coalesce(correo, ''), (FROM white_space)) AS correo
FROM alumnos
