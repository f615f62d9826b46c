-- uses: final_answers
SELECT SurveyID, QRecode, NumRespAnswer, TxtRespAnswer, count(*) AS cells,
       count(*) OVER (PARTITION BY SurveyID, QRecode, NumRespAnswer) > 1
           OR count(*) OVER (PARTITION BY SurveyID, QRecode, TxtRespAnswer) > 1 AS is_conflict
FROM final_answers
WHERE NumRespAnswer != '' AND TxtRespAnswer IS NOT NULL AND NOT contains(QID, 'TEXT')
GROUP BY SurveyID, QRecode, NumRespAnswer, TxtRespAnswer
QUALIFY bool_or(NumRespAnswer != TxtRespAnswer) OVER (PARTITION BY SurveyID, QRecode)
