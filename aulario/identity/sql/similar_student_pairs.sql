-- DuckDB counts edits in bytes, so each pair's characters are first renamed to ASCII ones.
WITH named AS (
    SELECT id_alumno, fecha_nacimiento, lower(nombre || ' ' || apellido) AS name
    FROM clean_students
    WHERE '' NOT IN (id_alumno, nombre, apellido)
), pairs AS (
    SELECT a.id_alumno AS id_a, b.id_alumno AS id_b, fecha_nacimiento, a.name AS one, b.name AS other,
        array_to_string(list_distinct(regexp_extract_all(one || other, '(?s).')), '') AS used,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)) AS plain
    FROM named a JOIN named b USING (fecha_nacimiento)
    WHERE a.id_alumno < b.id_alumno AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT id_a, id_b, fecha_nacimiento,
    levenshtein(translate(one, used, plain), translate(other, used, plain))::INT AS distance
FROM pairs
WHERE distance <= 2
