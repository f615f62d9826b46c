-- uses: unpivot_labels, unpivot_codes, response_id_rows
SELECT SurveyID, ResponseID, QRecode, NumRespAnswer, TxtRespAnswer
FROM unpivot_labels FULL JOIN unpivot_codes USING (SurveyID, ResponseID, QRecode)
UNION ALL BY NAME
FROM response_id_rows
