-- uses: versioned_codebook
WITH older AS (
    SELECT * REPLACE (version_no + 1 AS version_no) FROM versioned_codebook
), compared AS (
    SELECT SurveyID, version_no, CQID,
           CASE WHEN o.QID IS NULL THEN 'added'
                WHEN n.QID IS NULL THEN 'removed'
                WHEN o.QuestionText != n.QuestionText OR o.Display != n.Display THEN 'reworded'
                WHEN o.FlowSort IS DISTINCT FROM n.FlowSort OR o.BlockElementSort != n.BlockElementSort
                     OR o.ChoiceOrder_y IS DISTINCT FROM n.ChoiceOrder_y THEN 'moved' END AS change,
           o.QuestionText AS old_question, n.QuestionText AS new_question, o.Display AS old_display,
           n.Display AS new_display
    FROM versioned_codebook n FULL JOIN older o USING (SurveyID, version_no, CQID)
)
SELECT SurveyID, version_no, CQID, fetched_at, change, old_question, new_question, old_display, new_display
FROM compared JOIN definition_versions USING (SurveyID, version_no)
WHERE version_no > 1 AND CQID != '' AND change IS NOT NULL
