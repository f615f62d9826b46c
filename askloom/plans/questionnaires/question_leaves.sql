-- uses: drop_translations
SELECT SurveyID, leaf_no, path, segments[1] AS QID,
       CASE WHEN len(segments) = 2 THEN segments[2] ELSE array_to_string(segments[2:-2], '.') END AS QPath,
       CASE WHEN len(segments) > 2 THEN segments[-1] END AS ChoiceSetting,
       leaf_value,
       regexp_matches(QPath, '(?s)Choices.') AS is_choice,
       regexp_matches(QPath, '(?s)Answers.') AS is_answer
FROM (SELECT *, string_split(path, '.') AS segments FROM drop_translations)
