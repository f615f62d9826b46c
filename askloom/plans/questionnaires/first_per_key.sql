-- uses: codebook_key
SELECT * FROM codebook_key
QUALIFY row_number() OVER (
    PARTITION BY SurveyID, CQID ORDER BY FlowSort NULLS LAST, BlockID, BlockElementSort, ChoiceOrder_y NULLS LAST) = 1
