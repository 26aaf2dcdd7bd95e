WITH steps AS (
    SELECT
        *,
        (calificacion - lag(calificacion) OVER history)::DECIMAL(4, 2) AS score_change,
        (fecha_evaluacion - lag(fecha_evaluacion) OVER history)::INTEGER AS days_since
    FROM (${daily_scores})
    WINDOW history AS (PARTITION BY empleado_id ORDER BY fecha_evaluacion)
),
runs AS (
    SELECT
        *,
        count(*) FILTER (coalesce(score_change, 0) >= 0) OVER (
            PARTITION BY empleado_id ORDER BY fecha_evaluacion
        ) AS run
    FROM steps
)
SELECT
    * EXCLUDE (run),
    row_number() OVER one_run::INTEGER - 1 AS declines
FROM runs
WINDOW one_run AS (PARTITION BY empleado_id, run ORDER BY fecha_evaluacion)
