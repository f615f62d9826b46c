-- uses: flow_elements, embedded_fields
SELECT SurveyID,
       (row_number() OVER (PARTITION BY SurveyID ORDER BY FlowSort, "Field", "Type", "Value" NULLS FIRST) - 1)::INT
           AS outline_no,
       FlowSort, FlowID, BlockID, FlowType, "Field", "Type", "Value"
FROM (FROM embedded_fields UNION ALL BY NAME FROM flow_elements WHERE EmbeddedData IS NULL)
