-- uses: missing_markers
SELECT DISTINCT response_id, try_strptime(end_date, '%Y-%m-%d %H:%M:%S') AS ended_at,
       strftime(ended_at, '%Y-Q') || quarter(ended_at) AS end_quarter,
       CASE WHEN area NOT IN (FROM missing_markers) THEN lower(trim(area, ' ')) END AS area,
       lower(trim(age_band, ' ')) AS age_band, lower(trim(channel, ' ')) AS channel,
       CASE WHEN regexp_full_match(q1, '[0-9]|10') THEN q1::INT END AS given_score
FROM tracker_codes
WHERE ended_at::VARCHAR = end_date
