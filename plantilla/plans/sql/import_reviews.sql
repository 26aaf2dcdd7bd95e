WITH judged AS (
    SELECT
        archivo,
        fila_id,
        try_cast(calificacion AS DECIMAL(18, 2)) AS score,
        fault IS NOT NULL
            OR score NOT BETWEEN 1 AND 5
            OR empleado_id NOT IN (SELECT empleado_id FROM empleados)
            OR evaluador_id NOT IN (SELECT empleado_id FROM empleados) AS is_bad
    FROM (${sheet_rows_with_faults})
    WHERE destino = 'evaluaciones'
)
SELECT
    archivo,
    count(*) AS rows_read,
    count(*) FILTER (is_bad) AS bad_rows,
    min(fila_id) FILTER (is_bad) AS first_bad_row,
    if(bad_rows = 0, rows_read, 0) AS rows_loaded,
    if(bad_rows = 0, sum(score), NULL)::DECIMAL(18, 2) AS score_sum
FROM judged
GROUP BY archivo
