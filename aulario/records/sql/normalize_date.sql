WITH stripped AS (
    SELECT fila, fecha_nacimiento AS raw_date,
        trim(coalesce(fecha_nacimiento, ''), (FROM white_space)) AS text
    FROM alumnos
), dashed AS (
    SELECT fila, raw_date,
        CASE
            WHEN regexp_full_match(
                text, '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?'
            ) THEN split_part(text, ' ', 1)
            WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN replace(text, '/', '-')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                THEN regexp_replace(text, '(\d+)/(\d+)/(\d+)', '\3-\1-\2')
        END AS text
    FROM stripped
)
SELECT fila, raw_date,
    CASE WHEN text NOT LIKE '0000%' THEN try_cast(text AS DATE)::VARCHAR END AS fecha_nacimiento
FROM dashed
