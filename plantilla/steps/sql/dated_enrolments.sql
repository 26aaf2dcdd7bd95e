SELECT * FROM empleados_capacitaciones WHERE fecha_completado IS NOT NULL
