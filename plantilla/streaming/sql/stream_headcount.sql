SELECT
    departamento_id,
    count(*) AS headcount,
    sum(salario_actual)::DECIMAL(20, 2) AS payroll,
    count(*) - count(jefe_id) AS without_manager
FROM (${merge_employee_changes})
GROUP BY ALL
