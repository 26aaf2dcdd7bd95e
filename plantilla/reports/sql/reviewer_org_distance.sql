WITH chains AS (${manager_chains})
SELECT
    evaluacion_id,
    list_filter(employee.chain, lambda id: list_contains(reviewer.chain, id))[1] AS common_id,
    (list_position(employee.chain, common_id) - 1)::INTEGER AS employee_steps,
    (list_position(reviewer.chain, common_id) - 1)::INTEGER AS reviewer_steps,
    CASE
        WHEN common_id IS NULL THEN 'unrelated'
        WHEN evaluador_id = review.empleado_id THEN 'self'
        WHEN evaluador_id = employee.chain[2] THEN 'manager'
        WHEN reviewer_steps = 0 THEN 'higher_manager'
        WHEN employee_steps = 0 THEN 'subordinate'
        ELSE 'colleague'
    END AS relation
FROM evaluaciones AS review
JOIN chains AS employee ON employee.empleado_id = review.empleado_id
JOIN chains AS reviewer ON reviewer.empleado_id = evaluador_id
