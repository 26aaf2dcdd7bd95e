SELECT * FROM (${scd2_employees}) WHERE fecha_inicio_vigencia = TIMESTAMP '2024-01-01'
