SELECT
    ausencia_id,
    (fecha_fin - fecha_inicio + 1)::INTEGER AS days,
    (fecha_registro::DATE - fecha_inicio)::INTEGER AS keyed_in_after
FROM ausencias
