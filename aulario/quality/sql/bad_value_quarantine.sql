WITH roster AS (
    SELECT a.*, r.id_alumno AS clean_id, bad_date FROM alumnos a JOIN roster_rows r USING (fila)
), grades AS (
    SELECT g.*, c.id_alumno AS raw_id FROM decided_grades g JOIN calificaciones c USING (fila)
)
SELECT 'alumnos' AS source, fila, 'blank_id' AS reason, id_alumno AS raw_value
FROM roster WHERE clean_id = ''
UNION ALL
SELECT 'alumnos', fila, 'repeated_student', id_alumno
FROM alumnos ANTI JOIN clean_students USING (fila)
UNION ALL
SELECT 'alumnos', fila, 'bad_date', fecha_nacimiento FROM roster WHERE bad_date
UNION ALL
SELECT 'calificaciones', fila, 'blank_id', raw_id FROM grades WHERE id_alumno = ''
UNION ALL
SELECT 'calificaciones', fila, if(typed = '', 'missing_score', 'bad_score'), raw_nota
FROM grades WHERE parsed_score IS NULL
UNION ALL
SELECT 'calificaciones', fila, 'clamped_score', raw_nota
FROM grades WHERE if(rescaled, from_percent, parsed_score) NOT BETWEEN 0 AND 5
UNION ALL
SELECT 'matriculas', fila, 'blank_id', id_alumno
FROM matriculas WHERE trim(coalesce(id_alumno, ''), (FROM white_space)) = ''
