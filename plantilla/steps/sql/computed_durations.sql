SELECT 'ausencias' AS table_name, ausencia_id AS row_id, dias_totales AS days
FROM (${scan_absences})
UNION ALL
SELECT 'capacitaciones', capacitacion_id, (fecha_fin - fecha_inicio + 1)::INTEGER
FROM capacitaciones
