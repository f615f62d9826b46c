-- uses: readable_definitions
SELECT SurveyID, f.key::INT AS FlowSort, f.value ->> 'FlowID' AS FlowID, f.value ->> 'ID' AS BlockID,
       f.value ->> 'Type' AS FlowType, f.value ->> 'EmbeddedData' AS EmbeddedData
FROM readable_definitions, json_each(doc, '$.result.SurveyFlow.Flow') f
WHERE json_type(doc, '$.result.SurveyFlow.Flow') = 'ARRAY'
