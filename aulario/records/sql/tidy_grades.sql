-- Every grade with clean text and with its score read both ways, before any scale decision.
WITH stripped AS (
    SELECT fila, lote, registrado, recibido, nota AS raw_nota,
        trim(coalesce(id_alumno, ''), (FROM white_space)) AS id_alumno,
        coalesce(
            nullif(trim(coalesce(asignatura, ''), (FROM white_space)), ''),
            trim(coalesce(materia, ''), (FROM white_space))
        ) AS asignatura,
        trim(coalesce(periodo, ''), (FROM white_space)) AS periodo,
        trim(coalesce(anio, ''), (FROM white_space)) AS anio,
        trim(coalesce(nota, ''), (FROM white_space)) AS typed
    FROM calificaciones
), parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(typed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(typed AS DOUBLE)
        END AS parsed_score
    FROM stripped
), converted AS (
    SELECT *, round_even(parsed_score / 20 * 100, 0) / 100 AS from_percent FROM parsed
)
SELECT *,
    if(parsed_score IS NULL, NULL, round_even(least(abs(greatest(parsed_score, 0)), 5) * 10, 0) / 10)
        AS nota_native,
    if(parsed_score IS NULL, NULL, round_even(least(abs(greatest(from_percent, 0)), 5) * 10, 0) / 10)
        AS nota_percent
FROM converted
