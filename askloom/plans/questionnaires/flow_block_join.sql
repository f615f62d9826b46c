-- uses: block_attributes, flow_elements
SELECT SurveyID, FlowSort, FlowID, BlockID, BlockType, BlockDescription, BlockElements
FROM block_attributes LEFT JOIN flow_elements USING (SurveyID, BlockID)
