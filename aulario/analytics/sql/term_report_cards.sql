WITH grades AS (
    SELECT * FROM decided_grades SEMI JOIN clean_students USING (id_alumno)
), terms AS (
    SELECT id_alumno, anio, asignatura, periodo, sum(tenths) AS total, count(nota) AS scores,
        round_even(total * 10 / scores, 0) / 100 AS mean
    FROM grades
    GROUP BY id_alumno, anio, asignatura, periodo
)
SELECT id_alumno, anio, asignatura,
    max(mean) FILTER (periodo = '1') AS term_1, max(mean) FILTER (periodo = '2') AS term_2,
    max(mean) FILTER (periodo = '3') AS term_3, max(mean) FILTER (periodo = '4') AS term_4,
    round_even(sum(total) * 10 / sum(scores), 0) / 100 AS year_mean, year_mean >= 3 AS passed
FROM terms
GROUP BY id_alumno, anio, asignatura
