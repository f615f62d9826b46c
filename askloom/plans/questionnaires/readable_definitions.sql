SELECT SurveyID, doc
FROM (SELECT survey_id AS SurveyID, CASE WHEN json_valid(body) THEN body END AS doc FROM survey_definitions)
WHERE json_type(doc, '$.result') = 'OBJECT'
