SELECT cambio_id, (fecha_cambio::DATE + 1)::TIMESTAMP AS effective_from FROM empleados_cambios
