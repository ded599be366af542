WITH RECURSIVE students AS (
    SELECT * FROM clean_students WHERE id_alumno <> ''
), links AS (
    SELECT a.id_alumno AS one, b.id_alumno AS other
    FROM students a JOIN students b ON lower(a.correo) = lower(b.correo)
    WHERE contains(a.correo, '@')
    UNION
    SELECT a.id_alumno, b.id_alumno
    FROM students a JOIN students b USING (fecha_nacimiento)
    WHERE lower(a.nombre) = lower(b.nombre) AND lower(a.apellido) = lower(b.apellido)
        AND '' NOT IN (a.nombre, a.apellido)
), reachable(id_alumno, member) AS (
    SELECT id_alumno, id_alumno FROM students
    UNION
    SELECT id_alumno, other FROM reachable JOIN links ON one = member
)
SELECT id_alumno, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY id_alumno
