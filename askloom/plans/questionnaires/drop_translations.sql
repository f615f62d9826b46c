-- uses: json_path_flatten
SELECT SurveyID, (row_number() OVER (PARTITION BY SurveyID ORDER BY leaf_no) - 1)::INT AS leaf_no, path, leaf_value
FROM json_path_flatten
WHERE contains(path, '.') AND NOT regexp_matches(path, '(?s).Language.')
