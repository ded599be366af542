WITH attending AS (
    SELECT id_alumno, anio FROM clean_enrollments
    EXCEPT
    SELECT id_alumno, anio FROM clean_enrollments WHERE estado = 'Retirada'
), owed AS (
    SELECT DISTINCT id_alumno, anio, asignatura, unnest(['1', '2', '3', '4']) AS periodo
    FROM clean_grades JOIN attending USING (id_alumno, anio)
    WHERE '' NOT IN (id_alumno, anio, asignatura)
)
SELECT id_alumno, anio, asignatura, periodo,
    if(count(fila) > 0, 'unusable_score', 'no_record') AS reason
FROM owed LEFT JOIN clean_grades USING (id_alumno, anio, asignatura, periodo)
GROUP BY ALL
HAVING count(nota) = 0
