-- uses: carry_sources, question_members, plain_texts
WITH RECURSIVE chain AS (
    SELECT SurveyID, QID, [QID] AS visited FROM question_objects
    UNION ALL
    SELECT c.SurveyID, c.QID, list_append(visited, s.source_qid)
    FROM chain c JOIN carry_sources s ON s.SurveyID = c.SurveyID AND s.QID = visited[-1]
    WHERE NOT list_contains(visited, s.source_qid)
)
SELECT c.SurveyID, c.QID, m.QID AS source_qid, member_id AS choice_id, (len(visited) - 1)::INT AS hops,
       coalesce(plain, '') AS Display
FROM chain c
JOIN question_members m ON m.SurveyID = c.SurveyID AND m.QID = visited[-1] AND holder = 'Choices'
LEFT JOIN plain_texts ON markup = (member ->> 'Display')
WHERE len(visited) > 1
