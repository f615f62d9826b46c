-- uses: block_elements, flow_elements
SELECT SurveyID, FlowSort, FlowID, BlockID, BlockType, BlockDescription, BlockElementSort, BlockElementType, QID
FROM block_elements LEFT JOIN flow_elements USING (SurveyID, BlockID)
