SELECT
    year(fecha)::INTEGER AS anio,
    month(fecha)::INTEGER AS mes,
    fecha,
    isodow(fecha)::INTEGER AS dia_semana,
    facts.empleado_id,
    genero,
    departments.nombre AS department_name,
    offices.nombre AS office_name,
    pais,
    tipo_ausencia,
    dias_totales,
    justificada
FROM (${natural_absence_facts}) AS facts
JOIN (${scd2_employees}) AS employees USING (emp_sk)
LEFT JOIN (${scd2_departments}) AS departments
    ON departments.departamento_id = facts.departamento_id AND departments.vigente
LEFT JOIN (${scd2_offices}) AS offices
    ON offices.codigo_oficina = facts.codigo_oficina AND offices.vigente
