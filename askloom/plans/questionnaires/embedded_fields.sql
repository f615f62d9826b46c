-- uses: flow_elements
SELECT DISTINCT SurveyID, FlowSort, FlowID, BlockID, FlowType,
       e.value ->> 'Field' AS "Field", e.value ->> 'Type' AS "Type", e.value ->> 'Value' AS "Value"
FROM flow_elements, json_each(CASE WHEN starts_with(EmbeddedData, '[') THEN EmbeddedData END) e
WHERE (e.value ->> 'Field') IS NOT NULL AND (e.value ->> 'Type') IS NOT NULL
