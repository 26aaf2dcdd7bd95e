-- The warehouse loads. The last one sees every record.
SELECT * FROM (
    VALUES
        (TIMESTAMP '2024-01-01', false),
        (TIMESTAMP '2024-07-01', false),
        (TIMESTAMP '2025-01-01', true)
) AS loads (load_ts, sees_all)
