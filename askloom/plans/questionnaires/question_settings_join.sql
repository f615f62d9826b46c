-- uses: question_attributes, setting_path
SELECT q.*,
       arg_min(leaf_value, leaf_no) FILTER (setting = 'Validation.Settings.ForceResponse')
           AS Validation_Settings_ForceResponse,
       arg_min(leaf_value, leaf_no) FILTER (setting = 'DynamicChoices.Locator') AS DynamicChoices_Locator,
       arg_min(leaf_value, leaf_no) FILTER (setting = 'AdditionalQuestions.QuestionText')
           AS AdditionalQuestions_QuestionText
FROM question_attributes q LEFT JOIN setting_path USING (SurveyID, QID)
GROUP BY ALL
