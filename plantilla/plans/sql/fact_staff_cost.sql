WITH totals AS (
    SELECT
        date_trunc('month', midnight)::DATE AS month_start,
        empleado_id,
        departamento_id,
        count(*)::INTEGER AS staff_days,
        sum(salario_actual * 100)::BIGINT AS cents,
        bool_or(midnight::DATE = last_day(midnight)) AS at_month_end
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days (midnight)
    JOIN (${backfill_employee_history}) AS versions
        ON fecha_inicio_vigencia <= midnight
        AND midnight < coalesce(fecha_fin_vigencia, TIMESTAMP 'infinity')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (cents),
    (sign(cents) * ((abs(cents) + 183) // 366) * 0.01)::DECIMAL(14, 2) AS salary_cost
FROM totals
