-- uses: distinct_records, export_names, missing_markers
WITH sent AS (
    SELECT SurveyID, cells[a.column_no + 1] AS address,
           try_strptime(cells[e.column_no + 1], '%Y-%m-%d %H:%M:%S') AS ended_at
    FROM distinct_records JOIN export_names a USING (SurveyID, use_labels)
    JOIN export_names e USING (SurveyID, use_labels)
    WHERE use_labels AND record_no >= 3 AND a.QRecode = 'IPAddress' AND e.QRecode = 'EndDate'
      AND address NOT IN (FROM missing_markers) AND ended_at::VARCHAR = cells[e.column_no + 1]
), gaps AS (
    SELECT *, ended_at - lag(ended_at) OVER (PARTITION BY SurveyID, address ORDER BY ended_at) > INTERVAL 60 MINUTE
        AS is_new
    FROM sent
)
SELECT SurveyID, address, min(ended_at) AS first_end, max(ended_at) AS last_end, count(*) AS submissions
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY SurveyID, address ORDER BY ended_at) AS burst FROM gaps)
GROUP BY SurveyID, address, burst
HAVING submissions >= 2
