-- uses: response_records, export_names
SELECT r.*
FROM response_records r JOIN export_names USING (SurveyID, use_labels)
WHERE QRecode = 'EndDate'
  AND try_strptime(cells[column_no + 1], '%Y-%m-%d %H:%M:%S')::VARCHAR = cells[column_no + 1]
  AND cells[column_no + 1] <= '2024-03-31 23:59:59'
