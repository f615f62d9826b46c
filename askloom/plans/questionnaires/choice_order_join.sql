-- uses: choice_attributes, choice_order
SELECT * FROM choice_attributes LEFT JOIN choice_order USING (SurveyID, QID, CQID)
