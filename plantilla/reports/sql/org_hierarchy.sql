SELECT
    empleado_id,
    CASE
        WHEN loops THEN 'cycle'
        WHEN stopped_at IS NULL THEN 'top'
        ELSE 'unknown_manager'
    END AS status,
    if(loops, NULL, chain[-1]) AS root_id,
    if(loops, NULL, len(chain) - 1)::INTEGER AS depth,
    if(loops, NULL, array_to_string(list_reverse(chain), '>')) AS reporting_line
FROM (${manager_chains})
