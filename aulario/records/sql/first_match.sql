SELECT id_alumno, if(e.fila IS NULL, [], [struct_pack(anio, estado, jornada)]) AS matriculas
FROM clean_students LEFT JOIN first_enrollments e USING (id_alumno)
