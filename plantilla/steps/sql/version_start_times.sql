SELECT fecha_inicio_vigencia, count(*) AS versions FROM (${scd2_employees}) GROUP BY ALL
