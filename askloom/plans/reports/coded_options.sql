-- uses: final_answers, question_members, question_settings, plain_texts
-- The choices and scale points of the surveys that have answers, with the code that exports use.
SELECT o.SurveyID, o.QID AS question_id, QuestionType, Selector, o.holder, o.member_id AS option_id, o.written_at,
       coalesce(r.member ->> '$', o.member_id) AS code, coalesce(plain, '') AS option_text,
       row_number() OVER (PARTITION BY o.SurveyID, o.QID, o.holder, code ORDER BY o.written_at) = 1 AS gets_picks
FROM question_members o
JOIN question_settings USING (SurveyID, QID)
LEFT JOIN question_members r
       ON r.SurveyID = o.SurveyID AND r.QID = o.QID AND r.member_id = o.member_id AND r.holder = 'RecodeValues'
LEFT JOIN plain_texts ON markup = (o.member ->> 'Display')
WHERE o.holder IN ('Choices', 'Answers') AND o.SurveyID IN (SELECT SurveyID FROM final_answers)
