SELECT
    fila_id,
    archivo,
    empleado_id,
    if(
        fila_id IN (
            SELECT fila_id FROM (${check_type_bounds}) WHERE column_name = 'fecha_evaluacion'
        ),
        NULL,
        try_cast(fecha_evaluacion AS DATE)
    ) AS fecha_evaluacion,
    calificacion::DECIMAL(3, 2) AS calificacion,
    evaluador_id,
    comentarios
FROM (${typed_sheet_rows})
WHERE destino = 'evaluaciones'
