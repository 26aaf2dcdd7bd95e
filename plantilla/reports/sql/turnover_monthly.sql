WITH staff AS (
    SELECT moment::DATE AS moment, empleado_id, departamento_id
    FROM generate_series(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS moments (moment)
    JOIN (${employee_events}) AS events ON fecha_cambio < moments.moment
    QUALIFY operacion <> 'D' AND row_number() OVER (
        PARTITION BY moments.moment, empleado_id ORDER BY fecha_cambio DESC, cambio_id DESC
    ) = 1
),
compared AS (
    SELECT month_start, was_in, now_in, unnest(list_distinct([was_in, now_in])) AS departamento_id
    FROM (SELECT moment AS month_start, empleado_id, departamento_id AS was_in FROM staff)
    FULL JOIN (
        SELECT
            (moment - INTERVAL 1 MONTH)::DATE AS month_start,
            empleado_id,
            departamento_id AS now_in
        FROM staff
    ) USING (month_start, empleado_id)
    WHERE year(month_start) = 2024
)
SELECT
    month_start,
    departamento_id,
    count(*) FILTER (was_in = departamento_id) AS opening,
    count(*) FILTER (was_in IS NULL) AS joiners,
    count(*) FILTER (now_in IS NULL) AS leavers,
    count(*) FILTER (was_in <> departamento_id) AS moved_in,
    count(*) FILTER (now_in <> departamento_id) AS moved_out,
    count(*) FILTER (now_in = departamento_id) AS closing,
    leavers / ((opening + closing) / 2) AS turnover
FROM compared
GROUP BY month_start, departamento_id
