-- uses: final_answers, export_column_map
WITH answers AS (
    FROM final_answers WHERE question_id IS NOT NULL
)
SELECT SurveyID, ResponseID,
       list(QRecode ORDER BY column_no NULLS LAST, QRecode) AS names,
       list(NumRespAnswer ORDER BY column_no NULLS LAST, QRecode) AS codes,
       list(TxtRespAnswer ORDER BY column_no NULLS LAST, QRecode) AS labels
FROM (SELECT DISTINCT SurveyID, ResponseID FROM answers)
JOIN (SELECT DISTINCT SurveyID, QRecode FROM answers) USING (SurveyID)
LEFT JOIN export_column_map USING (SurveyID, QRecode)
LEFT JOIN answers USING (SurveyID, ResponseID, QRecode)
GROUP BY SurveyID, ResponseID
