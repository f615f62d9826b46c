-- uses: final_answers, coded_options
SELECT o.SurveyID, o.question_id, s.option_id AS choice_id, o.option_id AS answer_id, o.option_text AS answer_text,
       count(ResponseID) AS picks,
       picks / nullif(sum(picks) OVER (PARTITION BY o.SurveyID, o.question_id, s.option_id), 0) AS share
FROM coded_options o
JOIN coded_options s USING (SurveyID, question_id)
LEFT JOIN final_answers a
       ON a.SurveyID = o.SurveyID AND a.question_id = o.question_id AND item = '-' || s.option_id
      AND NumRespAnswer = if(o.gets_picks, o.code, NULL)
WHERE o.QuestionType = 'Matrix' AND o.holder = 'Answers' AND s.holder = 'Choices'
GROUP BY o.SurveyID, o.question_id, s.option_id, o.option_id, o.option_text
