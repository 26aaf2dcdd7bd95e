SELECT fecha_inicio AS fecha, empleado_id, tipo_ausencia, dias_totales, justificada
FROM (${scan_absences})
