-- uses: question_leaves
SELECT SurveyID, leaf_no, QID,
       CASE WHEN len(rest) = 0 THEN QID
            WHEN contains(array_to_string(rest, '.'), 'Choices') THEN QID || '#' || rest[1] || '-' || rest[-1]
            ELSE QID || '-' || rest[1] END AS CQID,
       CASE WHEN contains(array_to_string(rest[2:], '.'), 'Image')
           THEN array_to_string(rest[2:], '.') || '.' ELSE '' END
           || ChoiceSetting AS attribute,
       leaf_value
FROM (SELECT *, string_split(QPath, '.')[2:] AS rest FROM question_leaves)
WHERE is_choice AND ChoiceSetting IS NOT NULL AND leaf_value IS NOT NULL
