-- Equal absences enter in the first load that offers any of them, under whichever version.
SELECT *
FROM (${absence_facts})
QUALIFY load_ts = min(load_ts) OVER (PARTITION BY empleado_id, tipo_ausencia, fecha, dias_totales)
