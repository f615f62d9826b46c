-- uses: response_records
SELECT * FROM response_records
WHERE ResponseID IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY SurveyID, use_labels, ResponseID)
