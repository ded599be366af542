SELECT id_alumno, aprobadas, reprobadas FROM grade_summary
