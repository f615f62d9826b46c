-- uses: final_answers
SELECT SurveyID, QRecode, TxtRespAnswer, count(*) AS responses
FROM final_answers
WHERE TxtRespAnswer IS NOT NULL AND NOT contains(item, 'TEXT') AND NOT contains(item, 'xyValues')
GROUP BY ALL
