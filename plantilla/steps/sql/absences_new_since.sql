SELECT *
FROM (${scan_absences})
QUALIFY count(*) FILTER (fecha_registro < TIMESTAMP '2024-01-01') OVER (
    PARTITION BY empleado_id, tipo_ausencia, fecha_inicio, fecha_fin
) = 0
