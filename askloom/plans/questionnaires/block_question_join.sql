-- uses: block_layout, question_choice_join
SELECT SurveyID, QID, * EXCLUDE (SurveyID, QID) FROM block_layout LEFT JOIN question_choice_join USING (SurveyID, QID)
