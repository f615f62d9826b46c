-- uses: readable_definitions
SELECT SurveyID, b.key AS block_key, b.value ->> 'ID' AS BlockID, b.value ->> 'Type' AS BlockType,
       b.value ->> 'Description' AS BlockDescription,
       CASE WHEN json_type(b.value, '$.BlockElements') = 'ARRAY' THEN b.value -> 'BlockElements' END AS elements
FROM readable_definitions, json_each(doc, '$.result.Blocks') b
WHERE json_type(doc, '$.result.Blocks') = 'OBJECT'
