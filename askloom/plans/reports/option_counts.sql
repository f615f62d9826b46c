-- uses: final_answers, question_texts
SELECT a.SurveyID, CQID, TxtRespAnswer, question_id, QuestionText,
       count(*) AS picks, count(DISTINCT ResponseID) AS respondents,
       picks / sum(picks) OVER (PARTITION BY a.SurveyID, question_id) AS share
FROM final_answers a LEFT JOIN question_texts t ON t.SurveyID = a.SurveyID AND t.QID = question_id
WHERE item = '' AND TxtRespAnswer IS NOT NULL
GROUP BY a.SurveyID, CQID, TxtRespAnswer, question_id, QuestionText
