SELECT
    year(fecha_inicio)::INTEGER AS anio,
    lower(trim(tipo_ausencia, ' ')) AS absence_type,
    CASE justificada WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS justification,
    count(*) FILTER (isodow(fecha_inicio) = 1) AS monday,
    count(*) FILTER (isodow(fecha_inicio) = 2) AS tuesday,
    count(*) FILTER (isodow(fecha_inicio) = 3) AS wednesday,
    count(*) FILTER (isodow(fecha_inicio) = 4) AS thursday,
    count(*) FILTER (isodow(fecha_inicio) = 5) AS friday,
    count(*) FILTER (isodow(fecha_inicio) = 6) AS saturday,
    count(*) FILTER (isodow(fecha_inicio) = 7) AS sunday,
    avg((isodow(fecha_inicio) IN (1, 5))::INTEGER) AS monday_friday_share
FROM ausencias
GROUP BY ALL
