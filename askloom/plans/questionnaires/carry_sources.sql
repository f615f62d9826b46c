-- uses: question_objects
SELECT SurveyID, QID, regexp_extract(question ->> '$.DynamicChoices.Locator', '^q://([^/]+)/', 1) AS source_qid
FROM question_objects
WHERE source_qid != ''
