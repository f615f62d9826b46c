-- uses: missing_markers
WITH visits AS (
    SELECT DISTINCT response_id, panel_ref, q3, try_strptime(end_date, '%Y-%m-%d %H:%M:%S') AS ended_at,
           CASE WHEN regexp_full_match(q1, '[0-9]|10') THEN q1::INT END AS score
    FROM tracker_labels
    WHERE panel_ref NOT IN (FROM missing_markers) AND q3 NOT IN (FROM missing_markers) AND ended_at::VARCHAR = end_date
), steps AS (
    SELECT *, lag(q3) OVER timeline AS from_answer, score - lag(score) OVER timeline AS change
    FROM visits
    WINDOW timeline AS (PARTITION BY panel_ref ORDER BY ended_at, response_id)
)
SELECT strftime(ended_at, '%Y-Q') || quarter(ended_at) AS end_quarter, from_answer, q3 AS to_answer,
       count(*) AS moves, count(DISTINCT panel_ref) AS members, avg(change) AS mean_score_change
FROM steps
WHERE from_answer IS NOT NULL
GROUP BY ALL
