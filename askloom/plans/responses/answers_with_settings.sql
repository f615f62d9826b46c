-- uses: final_answers, question_settings
SELECT a.*, s.* EXCLUDE (SurveyID, QID)
FROM final_answers a JOIN question_settings s ON s.SurveyID = a.SurveyID AND s.QID = a.question_id
