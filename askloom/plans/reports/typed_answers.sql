-- uses: final_answers
SELECT SurveyID, ResponseID, QRecode, question_id, TxtRespAnswer AS text
FROM final_answers
WHERE ends_with(item, 'TEXT') AND TxtRespAnswer IS NOT NULL
