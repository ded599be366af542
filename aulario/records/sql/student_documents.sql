SELECT id_alumno AS _id,
    struct_pack(id_alumno, nombre, apellido, correo, fecha_nacimiento) AS perfil,
    e.matriculas,
    g.calificaciones,
    struct_pack(
        promedio_general, nota_minima, nota_maxima,
        asignaturas_cursadas := coalesce(asignaturas_cursadas, 0),
        asignaturas_aprobadas := coalesce(aprobadas, 0),
        asignaturas_reprobadas := coalesce(reprobadas, 0),
        clasificacion := clasificacion_rendimiento
    ) AS resumen_academico
FROM student_results JOIN first_match e USING (id_alumno) JOIN nest_children g USING (id_alumno)
