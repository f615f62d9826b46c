WITH checks AS (
    SELECT DISTINCT * FROM export_polls
), endings AS (
    SELECT export_id, reply.status AS outcome, polled_at AS ended_at, reply.file AS file
    FROM checks
    WHERE reply.status != 'in progress'
    QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY polled_at) = 1
)
SELECT export_id, count(*) AS polls, min(polled_at) AS first_polled_at, coalesce(outcome, 'in progress') AS status,
       ended_at, file, coalesce(outcome IN ('failed', 'cancelled'), false) AS is_failed,
       max(reply.percentComplete) FILTER (NOT isnan(reply.percentComplete)) AS percent
FROM checks LEFT JOIN endings USING (export_id)
GROUP BY ALL
