-- uses: final_answers, question_members, plain_texts
WITH counts AS (
    SELECT SurveyID, question_id, split_part(item[2:], '-', 1) AS sub_id, split_part(item, '-', 2) AS choice_id,
           TxtRespAnswer, count(*) AS picks
    FROM final_answers
    WHERE TxtRespAnswer IS NOT NULL AND regexp_full_match(item, '#[0-9]+-[0-9]+(-[0-9]+)?')
    GROUP BY ALL
)
SELECT c.* EXCLUDE (picks), t.plain AS sub_question_text, s.plain AS statement, picks
FROM counts c
LEFT JOIN question_members m
       ON m.SurveyID = c.SurveyID AND m.QID = question_id AND member_id = sub_id AND holder = 'AdditionalQuestions'
LEFT JOIN plain_texts t ON t.markup = (member ->> 'QuestionText')
LEFT JOIN plain_texts s ON s.markup = (member ->> ('$.Choices."' || choice_id || '".Display'))
