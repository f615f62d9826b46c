-- uses: question_objects, carry_sources
WITH RECURSIVE links AS (
    SELECT SurveyID, QID, source_qid AS depends_on FROM carry_sources
    UNION
    SELECT SurveyID, QID, t.value ->> '$'
    FROM question_objects, json_tree(question -> 'DisplayLogic') t
    WHERE t.key = 'QuestionID' AND t.type = 'VARCHAR'
), walks AS (
    SELECT *, 1 AS hops, count(*) OVER (PARTITION BY SurveyID) AS longest FROM links
    UNION
    SELECT w.SurveyID, w.QID, l.depends_on, hops + 1, longest
    FROM walks w JOIN links l ON l.SurveyID = w.SurveyID AND l.QID = w.depends_on
    WHERE hops < longest
)
SELECT w.SurveyID, w.QID, depends_on, min(hops) AS hops, q.QID IS NOT NULL AS is_known
FROM walks w LEFT JOIN question_objects q ON q.SurveyID = w.SurveyID AND q.QID = depends_on
GROUP BY ALL
