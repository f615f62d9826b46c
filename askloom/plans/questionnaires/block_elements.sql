-- uses: block_objects
SELECT SurveyID, BlockID, BlockType, BlockDescription, e.key::INT AS BlockElementSort,
       e.value ->> 'Type' AS BlockElementType, coalesce(e.value ->> 'QuestionID', '') AS QID
FROM block_objects, json_each(elements) e
WHERE BlockID IS NOT NULL AND BlockType IS NOT NULL AND BlockDescription IS NOT NULL
