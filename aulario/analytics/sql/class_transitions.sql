WITH years AS (
    SELECT *, try_cast(anio AS INT) AS number
    FROM yearly_classes SEMI JOIN clean_students USING (id_alumno)
    WHERE regexp_full_match(anio, '\d{4}')
), moves AS (
    SELECT a.anio, a.class AS from_class, coalesce(b.class, 'Sin Calificaciones') AS to_class,
        count(*) AS students
    FROM years a LEFT JOIN years b ON a.id_alumno = b.id_alumno AND b.number = a.number + 1
    GROUP BY ALL
)
SELECT *, students / sum(students) OVER (PARTITION BY anio, from_class) AS share FROM moves
