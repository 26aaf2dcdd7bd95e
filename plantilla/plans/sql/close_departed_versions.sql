WITH gone AS (
    SELECT empleado_id
    FROM empleados_cambios
    WHERE fecha_cambio < TIMESTAMP '2025-01-01'
    GROUP BY ALL
    HAVING last(operacion ORDER BY fecha_cambio, cambio_id) = 'D'
),
marked AS (
    SELECT *, vigente AND empleado_id IN (FROM gone) AS departed FROM (${scd2_employees})
)
SELECT
    empleado_id,
    departamento_id,
    fecha_inicio_vigencia,
    if(departed, TIMESTAMP '2025-01-01', fecha_fin_vigencia) AS fecha_fin_vigencia,
    vigente AND NOT departed AS vigente,
    departed
FROM marked
