-- uses: question_objects, plain_texts
SELECT SurveyID, QID, coalesce(plain, '') AS QuestionText
FROM question_objects
LEFT JOIN plain_texts ON markup = coalesce(question ->> 'QuestionText_Unsafe', question ->> 'QuestionText')
