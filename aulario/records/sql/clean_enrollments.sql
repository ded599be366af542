SELECT fila,
    trim(coalesce(id_alumno, ''), (FROM white_space)) AS id_alumno,
    trim(coalesce(anio, ''), (FROM white_space)) AS anio,
    trim(coalesce(estado, ''), (FROM white_space)) AS estado,
    trim(coalesce(jornada, ''), (FROM white_space)) AS jornada
FROM matriculas
