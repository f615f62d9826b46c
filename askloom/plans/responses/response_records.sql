-- uses: distinct_records, export_names, missing_markers
SELECT r.*, CASE WHEN cells[column_no + 1] NOT IN (FROM missing_markers) THEN cells[column_no + 1] END AS ResponseID
FROM distinct_records r JOIN export_names USING (SurveyID, use_labels)
WHERE QRecode = 'ResponseID' AND record_no >= 3 AND cells IS NOT NULL
