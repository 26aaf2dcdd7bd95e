-- Each change of someone who stays on the staff, with the row that it replaces as `was`.
SELECT *, lag(events) OVER (PARTITION BY empleado_id ORDER BY fecha_cambio, cambio_id) AS was
FROM (${employee_events}) AS events
QUALIFY operacion <> 'D' AND was['operacion'] <> 'D'
