-- uses: final_answers, coded_options
SELECT o.SurveyID, o.question_id, option_id AS choice_id, code, option_text AS Display, count(ResponseID) AS picks,
       picks / nullif(sum(picks) OVER (PARTITION BY o.SurveyID, o.question_id), 0) AS share
FROM coded_options o
LEFT JOIN final_answers a
       ON a.SurveyID = o.SurveyID AND a.question_id = o.question_id AND item = ''
           AND NumRespAnswer = if(gets_picks, code, NULL)
WHERE holder = 'Choices' AND QuestionType = 'MC' AND Selector IN ('SAVR', 'SAHR', 'DL')
GROUP BY o.SurveyID, o.question_id, option_id, code, option_text
