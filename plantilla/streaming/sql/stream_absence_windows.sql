SELECT
    date_trunc('week', fecha_inicio)::DATE - days_back AS window_start,
    codigo_oficina,
    count(*) AS absences,
    sum(fecha_fin - fecha_inicio + 1)::BIGINT AS total_days,
    count(*) FILTER (NOT justificada) AS unjustified,
    count(*) FILTER (fecha_registro::DATE > fecha_inicio + 7) AS late_entries
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM ausencias)
JOIN empleados USING (empleado_id)
GROUP BY ALL
