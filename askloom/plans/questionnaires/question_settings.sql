-- uses: question_objects, question_members
WITH subs AS (
    SELECT SurveyID, QID,
           arg_min(member ->> 'QuestionText', written_at) AS sub_question_text,
           arg_min(member ->> 'Selector', written_at) AS sub_question_selector
    FROM question_members
    WHERE holder = 'AdditionalQuestions'
    GROUP BY ALL
)
SELECT SurveyID, QID,
       question ->> 'QuestionType' AS QuestionType,
       question ->> 'Selector' AS Selector,
       question ->> 'SubSelector' AS SubSelector,
       question ->> 'DataExportTag' AS DataExportTag,
       nullif(question ->> 'Labels', '{}') AS Labels,
       question ->> '$.Validation.Settings.ForceResponse' AS force_response,
       question ->> '$.Validation.Settings.ContentType' AS content_type,
       question ->> '$.Validation.Settings.ValidNumber.Min' AS min_value,
       question ->> '$.Validation.Settings.ValidNumber.Max' AS max_value,
       question ->> '$.DynamicChoices.Locator' AS carry_locator,
       sub_question_text, sub_question_selector
FROM question_objects LEFT JOIN subs USING (SurveyID, QID)
