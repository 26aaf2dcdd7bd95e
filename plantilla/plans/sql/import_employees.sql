WITH tested AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN departamento_id NOT IN (SELECT departamento_id FROM departamentos)
                OR try_cast(puesto_id AS BIGINT) NOT IN (SELECT puesto_id FROM puestos)
                OR codigo_oficina NOT IN (SELECT codigo_oficina FROM oficinas)
                OR jefe_id IS NOT NULL AND jefe_id NOT IN (SELECT empleado_id FROM empleados)
                THEN 'reference'
            WHEN empleado_id IN (SELECT empleado_id FROM empleados)
                OR email IN (SELECT email FROM empleados)
                THEN 'exists'
        END AS failure
    FROM (${sheet_rows_with_faults})
    WHERE destino = 'empleados'
),
judged AS (
    SELECT
        *,
        CASE
            WHEN failure IS NOT NULL THEN failure
            WHEN fila_id > min(fila_id) OVER (PARTITION BY failure, empleado_id) THEN 'repeated'
            WHEN fila_id > min(fila_id) OVER (PARTITION BY failure, email) THEN 'repeated'
            ELSE 'loaded'
        END AS status
    FROM tested
)
SELECT
    fila_id,
    status,
    empleado_id,
    if(status = 'loaded', fecha_contratacion, NULL)::DATE AS fecha_contratacion,
    if(status = 'loaded', puesto_id, NULL)::BIGINT AS puesto_id,
    if(status = 'loaded', salario_actual, NULL)::DECIMAL(10, 2) AS salario_actual
FROM judged
