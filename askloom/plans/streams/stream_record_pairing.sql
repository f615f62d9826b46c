-- uses: response_records
SELECT SurveyID, ResponseID,
       min(recorded_at) FILTER (use_labels) AS labels_at, min(recorded_at) FILTER (NOT use_labels) AS codes_at,
       CASE WHEN codes_at IS NULL THEN 'labels_only' WHEN labels_at IS NULL THEN 'codes_only' ELSE 'paired' END AS state
FROM response_records
WHERE ResponseID IS NOT NULL
GROUP BY SurveyID, ResponseID
