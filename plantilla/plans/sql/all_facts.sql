-- The three fact tables stacked. `record` tells facts of one employee and day apart.
SELECT
    'hechos_ausencias' AS table_name,
    load_ts,
    fecha,
    emp_sk,
    empleado_id,
    [tipo_ausencia, dias_totales::VARCHAR] AS record,
    dias_totales::DECIMAL(18, 2) AS measure,
    NULL::BIGINT AS evaluador_emp_sk
FROM (${absence_facts})
UNION ALL
SELECT
    'hechos_evaluaciones', load_ts, fecha, emp_sk, empleado_id,
    [calificacion::VARCHAR], calificacion, evaluador_emp_sk
FROM (${review_facts})
UNION ALL
SELECT
    'hechos_capacitaciones', load_ts, fecha, emp_sk, empleado_id,
    [capacitacion_id::VARCHAR], calificacion, NULL
FROM (${training_facts})
