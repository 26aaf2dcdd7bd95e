-- One row per absence and day of 2023 and 2024 that it covers.
SELECT
    empleado_id,
    lower(trim(tipo_ausencia, ' ')) AS absence_type,
    unnest(generate_series(
        greatest(fecha_inicio, DATE '2023-01-01'),
        least(fecha_fin, DATE '2024-12-31'),
        INTERVAL 1 DAY
    ))::DATE AS fecha
FROM ausencias
