WITH lags AS (
    SELECT date_trunc('month', recibido)::DATE AS month_start,
        floor((epoch_us(recibido) - epoch_us(registrado)) / 1e6)::BIGINT AS lag
    FROM calificaciones
), months AS (
    SELECT month_start, count(*) AS grade_rows, count(*) - count(lag) AS undated,
        count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag > 30 * 86400) AS late_rows,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS sorted
    FROM lags
    GROUP BY month_start
)
SELECT * EXCLUDE (sorted),
    sorted[(len(sorted) + 1) // 2] AS median_lag_s,
    sorted[(len(sorted) * 19 + 19) // 20] AS p95_lag_s,
    sorted[-1] AS max_lag_s
FROM months
