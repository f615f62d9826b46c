-- uses: choice_attributes, choice_order, question_members, plain_texts
WITH by_choice AS (
    SELECT SurveyID, QID, QID || '-' || member_id AS CQID,
           any_value(member ->> '$') FILTER (holder = 'VariableNaming') AS VariableNaming,
           any_value(member ->> '$') FILTER (holder = 'ChoiceDataExportTags') AS ChoiceDataExportTags_y
    FROM question_members
    GROUP BY ALL
)
SELECT SurveyID, QID, CQID, coalesce(plain, '') AS Display, Image_Display, Image_ImageLocation,
       VariableNaming, ChoiceDataExportTags_y, ChoiceOrder_y, CRecode
FROM choice_attributes
LEFT JOIN by_choice USING (SurveyID, QID, CQID)
LEFT JOIN choice_order USING (SurveyID, QID, CQID)
LEFT JOIN plain_texts ON markup = choice_attributes.Display
