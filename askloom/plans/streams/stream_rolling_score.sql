-- uses: dated_tracker_codes
SELECT date_trunc('week', ended_at)::TIMESTAMP - to_weeks(back::INT) AS window_start, coalesce(area, '(none)') AS area,
       count(*) AS responses,
       100 * (count(*) FILTER (given_score >= 9) - count(*) FILTER (given_score <= 6)) / count(*) AS score
FROM (SELECT *, unnest(range(4)) AS back FROM dated_tracker_codes)
WHERE given_score IS NOT NULL
GROUP BY ALL
