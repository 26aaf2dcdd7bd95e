SELECT
    empleado_id,
    list_min(chain[entry:]) AS cycle_id,
    len(chain[entry:])::INTEGER AS cycle_length,
    stopped_at AS entry_id,
    (entry - 1)::INTEGER AS steps_to_cycle
FROM (SELECT *, list_position(chain, stopped_at) AS entry FROM (${manager_chains}) WHERE loops)
