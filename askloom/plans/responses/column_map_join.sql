-- uses: code_label_join, export_column_map
WITH with_empty_columns AS (
    FROM code_label_join
    UNION ALL BY NAME
    SELECT SurveyID, QRecode FROM export_column_map ANTI JOIN code_label_join USING (SurveyID, QRecode)
    WHERE SurveyID IN (SELECT SurveyID FROM export_column_map WHERE QRecode = 'ResponseID')
)
SELECT SurveyID, ResponseID, QRecode, coalesce(QID, QRecode) AS QID, NumRespAnswer, TxtRespAnswer
FROM with_empty_columns LEFT JOIN export_column_map USING (SurveyID, QRecode)
