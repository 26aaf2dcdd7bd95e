SELECT
    * EXCLUDE (estado_civil, email, telefono, puesto_id)
    REPLACE (salario_actual::DECIMAL(12, 2) AS salario_actual),
    TIMESTAMP '2024-01-01' AS fecha_inicio_vigencia,
    NULL::TIMESTAMP AS fecha_fin_vigencia,
    true AS vigente
FROM empleados
