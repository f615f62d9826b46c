-- uses: final_answers
SELECT SurveyID, QRecode, question_id, r.cells[column_no + 1] AS marker, count(*) AS cells,
       count(NumRespAnswer) AS coded
FROM final_answers
JOIN export_column_map USING (SurveyID, QRecode)
JOIN kept_responses r USING (SurveyID, ResponseID)
WHERE use_labels AND question_id IS NOT NULL AND TxtRespAnswer IS NULL AND marker != ''
GROUP BY ALL
