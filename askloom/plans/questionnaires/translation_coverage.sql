-- uses: question_objects, question_members
WITH choices AS (
    SELECT SurveyID, QID, '$.Choices."' || member_id || '".Display' AS display_path
    FROM question_members WHERE holder = 'Choices'
), translations AS (
    SELECT SurveyID, member_id AS language,
           json_type(member, '$.QuestionText') = 'VARCHAR' AND (member ->> 'QuestionText') != '' AS has_text,
           (SELECT count(*) FROM choices c
            WHERE c.SurveyID = m.SurveyID AND c.QID = m.QID
              AND json_type(member, display_path) = 'VARCHAR' AND (member ->> display_path) != '') AS choice_count
    FROM question_members m WHERE holder = 'Language'
)
SELECT SurveyID, language,
       (SELECT count(*) FROM question_objects q WHERE q.SurveyID = t.SurveyID) AS questions,
       count(*) FILTER (has_text) AS translated_questions,
       (SELECT count(*) FROM choices c WHERE c.SurveyID = t.SurveyID) AS choices,
       sum(choice_count)::BIGINT AS translated_choices
FROM translations t
GROUP BY SurveyID, language
