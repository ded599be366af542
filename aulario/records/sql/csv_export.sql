SELECT * REPLACE (
    nullif(id_alumno, '') AS id_alumno, nullif(nombre, '') AS nombre,
    nullif(apellido, '') AS apellido, nullif(grado, '') AS grado, nullif(correo, '') AS correo,
    nullif(sede, '') AS sede, nullif(anio, '') AS anio, nullif(estado, '') AS estado,
    nullif(jornada, '') AS jornada
)
FROM final_dataset
