-- uses: json_path_flatten
SELECT SurveyID, leaf_no, path, segments[1] AS QID,
       CASE WHEN len(segments) > 2 THEN array_to_string(segments[2:-2], '.') ELSE segments[2] END AS QPath,
       CASE WHEN len(segments) > 2 THEN segments[-1] END AS ChoiceSetting
FROM (SELECT *, string_split(path, '.') AS segments FROM json_path_flatten)
