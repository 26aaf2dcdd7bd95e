WITH judged AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN try_cast(fecha_fin AS DATE) < try_cast(fecha_inicio AS DATE) THEN 'range'
            WHEN empleado_id NOT IN (SELECT empleado_id FROM empleados) THEN 'reference'
            ELSE 'loaded'
        END AS status
    FROM (${sheet_rows_with_faults})
    WHERE destino = 'ausencias'
),
loaded AS (
    SELECT
        fila_id,
        (SELECT greatest(max(ausencia_id), 0) FROM ausencias)
            + row_number() OVER (ORDER BY fila_id) AS ausencia_id,
        empleado_id,
        fecha_inicio::DATE AS fecha_inicio,
        (fecha_fin::DATE - fecha_inicio::DATE + 1)::INTEGER AS dias_totales,
        trim(justificada, ' ')::BOOLEAN AS justificada,
        TIMESTAMP '2025-01-01' AS fecha_registro
    FROM judged
    WHERE status = 'loaded'
)
SELECT fila_id, status, loaded.* EXCLUDE (fila_id)
FROM judged
LEFT JOIN loaded USING (fila_id)
