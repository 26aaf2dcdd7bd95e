WITH counted AS (FROM evaluaciones WHERE evaluador_id <> empleado_id),
compared AS (
    SELECT
        *,
        (
            SELECT avg(peer.calificacion)
            FROM counted AS peer
            WHERE peer.empleado_id = own.empleado_id AND peer.evaluador_id <> own.evaluador_id
        ) AS peer_score
    FROM counted AS own
)
SELECT
    evaluador_id,
    count(*) AS reviews,
    count(DISTINCT empleado_id) AS employees,
    count(peer_score) AS comparable_reviews,
    avg(calificacion) FILTER (peer_score IS NOT NULL) AS own_mean,
    avg(peer_score) AS peer_mean
FROM compared
GROUP BY ALL
