-- uses: question_objects
SELECT SurveyID, QID, QID || '-' || (o.value ->> '$') AS CQID, min(o.key::INT) AS ChoiceOrder_y,
       o.value ->> '$' AS CRecode
FROM question_objects, json_each(question, '$.ChoiceOrder') o
WHERE json_type(question, '$.ChoiceOrder') = 'ARRAY' AND o.type != 'NULL'
GROUP BY ALL
