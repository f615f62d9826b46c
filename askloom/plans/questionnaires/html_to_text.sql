-- uses: question_leaves, plain_texts
SELECT SurveyID, path, leaf_value AS markup, coalesce(plain, '') AS plain
FROM question_leaves LEFT JOIN plain_texts t ON t.markup = leaf_value
WHERE coalesce(ChoiceSetting, QPath) IN ('QuestionText', 'QuestionText_Unsafe', 'Display')
