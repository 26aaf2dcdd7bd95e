SELECT
    departamento_id,
    month_start,
    total_days,
    avg(total_days) OVER (months ROWS 2 PRECEDING) AS moving_average,
    sum(total_days) OVER this_year::BIGINT AS year_to_date,
    lag(total_days, 12) OVER months AS year_before
FROM (${department_months})
WINDOW
    months AS (PARTITION BY departamento_id ORDER BY month_start),
    this_year AS (PARTITION BY departamento_id, year(month_start) ORDER BY month_start)
