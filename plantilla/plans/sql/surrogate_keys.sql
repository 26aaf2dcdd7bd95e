SELECT
    empleado_id,
    capacitacion_id,
    if(fecha_completado < DATE '2024-01-01', 1, 2) AS batch,
    row_number() OVER (ORDER BY batch, empleado_id, capacitacion_id) AS enrolment_sk
FROM empleados_capacitaciones
