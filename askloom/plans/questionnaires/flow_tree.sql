-- uses: readable_definitions
WITH RECURSIVE nodes AS (
    SELECT SurveyID, []::INT[] AS place, doc -> '$.result.SurveyFlow' AS node, NULL::VARCHAR AS parent_flow_id,
           false AS is_conditional
    FROM readable_definitions
    UNION ALL
    SELECT SurveyID, list_append(place, f.key::INT), f.value, CASE WHEN len(place) > 0 THEN node ->> 'FlowID' END,
           is_conditional OR (len(place) > 0 AND (node ->> 'Type') IS NOT DISTINCT FROM 'Branch')
    FROM nodes, json_each(node, '$.Flow') f
    WHERE json_type(node, '$.Flow') = 'ARRAY'
)
SELECT SurveyID, (row_number() OVER (PARTITION BY SurveyID ORDER BY place) - 1)::INT AS visit_no,
       (len(place) - 1)::INT AS depth, array_to_string(place, '.') AS flow_path,
       node ->> 'FlowID' AS FlowID, node ->> 'Type' AS FlowType, node ->> 'ID' AS BlockID, parent_flow_id,
       is_conditional
FROM nodes
WHERE len(place) > 0
