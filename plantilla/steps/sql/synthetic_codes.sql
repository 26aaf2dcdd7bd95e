SELECT
    empleado_id AS real_id,
    if(place % 2 = 1, 'Masculino', 'Femenino') AS genero,
    CASE place % 3 WHEN 1 THEN 'Soltero' WHEN 2 THEN 'Casado' ELSE 'Divorciado' END AS estado_civil
FROM (SELECT empleado_id, row_number() OVER (ORDER BY empleado_id) AS place FROM empleados)
