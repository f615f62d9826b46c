-- uses: question_leaves
SELECT SurveyID, QID, (row_number() OVER (PARTITION BY SurveyID, QID ORDER BY leaf_no))::INT AS AnswerSort,
       CASE WHEN contains(array_to_string(rest, '.'), 'Answers') THEN '#' || rest[1] || '-' || rest[3]
            WHEN len(rest) > 0 THEN array_to_string(rest, '.') END AS CRecode,
       leaf_value
FROM (SELECT *, string_split(QPath, '.')[2:] AS rest FROM question_leaves)
WHERE is_answer
