-- uses: choice_attributes, choice_settings
SELECT * FROM choice_attributes LEFT JOIN choice_settings USING (SurveyID, CQID)
