-- uses: block_layout, question_choices, question_texts, question_settings
SELECT SurveyID, FlowSort, FlowID, BlockID, BlockType, BlockDescription, BlockElementSort, BlockElementType, QID,
       coalesce(QuestionText, '') AS QuestionText, QuestionType, Selector, SubSelector, DataExportTag,
       CASE WHEN contains(c.CQID, 'QID') THEN c.CQID ELSE QID END AS CQID,
       coalesce(Display, '') AS Display, Image_Display, Image_ImageLocation,
       VariableNaming, ChoiceDataExportTags_y, ChoiceOrder_y, CRecode
FROM block_layout
LEFT JOIN question_texts USING (SurveyID, QID)
LEFT JOIN question_settings USING (SurveyID, QID)
LEFT JOIN question_choices c USING (SurveyID, QID)
