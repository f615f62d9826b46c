-- uses: question_settings_join, choice_order_join, choice_settings
SELECT *
FROM question_settings_join
FULL JOIN (FROM choice_order_join LEFT JOIN choice_settings USING (SurveyID, CQID)) USING (SurveyID, QID)
