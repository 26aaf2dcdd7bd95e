SELECT * EXCLUDE (cambio_id, fecha_cambio, operacion), cambio_id AS last_cambio_id
FROM (${employee_events})
QUALIFY operacion <> 'D'
    AND row_number() OVER (PARTITION BY empleado_id ORDER BY fecha_cambio DESC, cambio_id DESC) = 1
