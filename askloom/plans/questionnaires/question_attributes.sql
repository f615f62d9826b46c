-- uses: classify_paths
SELECT SurveyID, QID,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'QuestionText') AS QuestionText,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'QuestionType') AS QuestionType,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'Selector') AS Selector,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'SubSelector') AS SubSelector,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'DataExportTag') AS DataExportTag,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'Labels') AS Labels
FROM classify_paths
WHERE is_attribute
GROUP BY ALL
