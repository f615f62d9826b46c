-- uses: readable_definitions
SELECT SurveyID, q.key AS QID, q.value AS question
FROM readable_definitions, json_each(doc, '$.result.Questions') q
WHERE json_type(doc, '$.result.Questions') = 'OBJECT'
