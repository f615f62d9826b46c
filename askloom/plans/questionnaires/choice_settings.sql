-- uses: question_leaves
SELECT SurveyID, if(contains(ChoiceSetting, '-'), QID, QID || '-' || ChoiceSetting) AS CQID,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'RecodeValues') AS RecodeValues,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'VariableNaming') AS VariableNaming,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'ChoiceDataExportTags') AS ChoiceDataExportTags,
       arg_min(leaf_value, leaf_no) FILTER (QPath = 'AnalyzeChoices') AS AnalyzeChoices
FROM question_leaves
WHERE NOT is_choice AND NOT is_answer AND NOT starts_with(QPath, 'Labels.')
  AND regexp_full_match(replace(ChoiceSetting, '-', ''), '[0-9]+')
GROUP BY ALL
