-- uses: first_per_key
SELECT SurveyID, FlowSort, FlowID, BlockElementSort, BlockDescription, QID, CQID, QuestionText,
       if(count(QuestionType) OVER survey = 0, '', QuestionType) AS QuestionType,
       if(count(Selector) OVER survey = 0, '', Selector) AS Selector,
       if(count(SubSelector) OVER survey = 0, '', SubSelector) AS SubSelector,
       if(count(DataExportTag) OVER survey = 0, '', DataExportTag) AS DataExportTag,
       if(count(ChoiceDataExportTags_y) OVER survey = 0, '', ChoiceDataExportTags_y) AS ChoiceDataExportTags_y,
       Display,
       if(count(Image_Display) OVER survey = 0, '', Image_Display) AS Image_Display,
       if(count(Image_ImageLocation) OVER survey = 0, '', Image_ImageLocation) AS Image_ImageLocation,
       if(count(VariableNaming) OVER survey = 0, '', VariableNaming) AS VariableNaming,
       ChoiceOrder_y, CRecode
FROM first_per_key
WINDOW survey AS (PARTITION BY SurveyID)
