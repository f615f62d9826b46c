-- uses: classify_paths
SELECT SurveyID, leaf_no, QID,
       array_to_string(if(contains(QPath || '.' || ChoiceSetting, 'AdditionalQuestions'), [parts[2]] || parts[4:],
             parts[2:]), '.')
           AS setting,
       leaf_value
FROM (SELECT *, string_split(path, '.') AS parts FROM classify_paths)
WHERE is_setting
