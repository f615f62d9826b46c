-- uses: block_objects
SELECT SurveyID, BlockID, BlockType, BlockDescription, elements ->> '$[*]' AS BlockElements FROM block_objects
