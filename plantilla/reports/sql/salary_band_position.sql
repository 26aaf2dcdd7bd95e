SELECT
    empleado_id,
    puesto_id,
    salario_actual,
    CASE
        WHEN salario_minimo IS NULL THEN 'unknown'
        WHEN salario_actual < salario_minimo THEN 'below'
        WHEN salario_actual > salario_maximo THEN 'above'
        ELSE 'within'
    END AS band_status,
    CASE band_status
        WHEN 'below' THEN salario_minimo - salario_actual
        WHEN 'above' THEN salario_actual - salario_maximo
        WHEN 'within' THEN 0
    END::DECIMAL(11, 2) AS outside_by,
    salario_actual::DOUBLE / nullif((salario_minimo + salario_maximo) / 2, 0) AS midpoint_ratio,
    cume_dist() OVER (PARTITION BY puesto_id ORDER BY salario_actual) AS peer_share
FROM empleados
LEFT JOIN puestos USING (puesto_id)
