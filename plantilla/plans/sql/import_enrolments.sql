WITH typed AS (
    SELECT
        *,
        try_cast(capacitacion_id AS BIGINT) AS course,
        try_cast(calificacion AS DECIMAL(18, 2)) AS score
    FROM (${sheet_rows_with_faults})
    WHERE destino = 'empleados_capacitaciones'
),
tested AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN score NOT BETWEEN 0 AND 100 THEN 'range'
            WHEN empleado_id NOT IN (SELECT empleado_id FROM empleados)
                OR course NOT IN (SELECT capacitacion_id FROM capacitaciones)
                THEN 'reference'
            WHEN EXISTS (
                FROM empleados_capacitaciones AS stored
                WHERE stored.empleado_id = typed.empleado_id AND stored.capacitacion_id = course
            ) THEN 'exists'
        END AS failure
    FROM typed
),
judged AS (
    SELECT
        *,
        CASE
            WHEN failure IS NOT NULL THEN failure
            WHEN fila_id > min(fila_id) OVER (PARTITION BY failure, empleado_id, course)
                THEN 'repeated'
            ELSE 'loaded'
        END AS status
    FROM tested
)
SELECT
    fila_id,
    status,
    if(status = 'loaded', empleado_id, NULL) AS empleado_id,
    if(status = 'loaded', course, NULL) AS capacitacion_id,
    if(status = 'loaded', score, NULL)::DECIMAL(5, 2) AS calificacion,
    if(status = 'loaded', fecha_completado, NULL)::DATE AS fecha_completado
FROM judged
