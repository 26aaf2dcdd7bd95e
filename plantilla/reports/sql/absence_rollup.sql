SELECT
    (3 - grouping(pais) - grouping(codigo_oficina) - grouping(absence_type))::INTEGER AS depth,
    pais,
    codigo_oficina,
    absence_type,
    count(*) AS absences,
    sum(fecha_fin - fecha_inicio + 1)::BIGINT AS total_days,
    count(DISTINCT empleado_id) AS employees
FROM (SELECT *, lower(trim(tipo_ausencia, ' ')) AS absence_type FROM ausencias)
LEFT JOIN empleados USING (empleado_id)
LEFT JOIN oficinas USING (codigo_oficina)
GROUP BY ROLLUP (pais, codigo_oficina, absence_type)
HAVING count(*) > 0
