WITH known AS (
    SELECT e.*, m.recibido FROM clean_enrollments e JOIN matriculas m USING (fila)
)
SELECT g.fila, g.id_alumno, g.anio, e.fila AS enrollment_fila, estado, jornada,
    coalesce(estado = 'Retirada', false) AS after_withdrawal
FROM tidy_grades g
    LEFT JOIN known e ON g.id_alumno = e.id_alumno AND g.anio = e.anio AND e.recibido <= g.registrado
QUALIFY row_number() OVER (PARTITION BY g.fila ORDER BY e.recibido DESC, e.fila DESC) = 1
