-- uses: readable_definitions
WITH RECURSIVE nodes AS (
    SELECT SurveyID, NULL::VARCHAR AS dotted, doc -> '$.result.Questions' AS node, []::UBIGINT[] AS place
    FROM readable_definitions
    UNION ALL
    SELECT SurveyID, concat_ws('.', dotted, m.key), m.value, list_append(place, m.id)
    FROM nodes, json_each(node) m
    WHERE json_type(node) = 'OBJECT'
)
SELECT SurveyID, (row_number() OVER (PARTITION BY SurveyID ORDER BY place) - 1)::INT AS leaf_no,
       dotted AS path, node ->> '$' AS leaf_value
FROM nodes
WHERE dotted IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
