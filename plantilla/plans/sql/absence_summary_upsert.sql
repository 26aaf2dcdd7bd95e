WITH batched AS (
    SELECT
        *,
        CASE
            WHEN fecha_registro < TIMESTAMP '2024-01-01' THEN 1
            WHEN fecha_registro < TIMESTAMP '2024-07-01' THEN 2
            ELSE 3
        END AS batch
    FROM ausencias
)
SELECT
    empleado_id,
    date_trunc('month', fecha_inicio)::DATE AS month_start,
    count(*) AS absences,
    sum(fecha_fin - fecha_inicio + 1)::BIGINT AS total_days,
    min(batch) AS first_batch,
    max(batch) AS last_batch
FROM batched
GROUP BY ALL
