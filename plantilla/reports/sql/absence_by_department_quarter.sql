SELECT
    departamento_id,
    year(fecha)::INTEGER AS anio,
    quarter(fecha)::INTEGER AS trimestre,
    nombre AS department_name,
    count(*) AS absences,
    sum(dias_totales)::BIGINT AS total_days,
    count(DISTINCT empleado_id) AS employees,
    avg((NOT justificada)::INTEGER) AS unjustified_share
FROM (${natural_absence_facts}) AS facts
LEFT JOIN (FROM (${scd2_departments}) WHERE vigente) AS departments USING (departamento_id)
GROUP BY ALL
