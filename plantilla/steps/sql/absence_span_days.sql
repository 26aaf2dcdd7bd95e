SELECT unnest(generate_series(min(fecha_inicio), max(fecha_inicio), INTERVAL 1 DAY))::DATE AS fecha
FROM ausencias
