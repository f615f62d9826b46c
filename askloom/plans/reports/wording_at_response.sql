-- uses: versions_as_surveys as readable_definitions, question_texts, final_answers, respondent_facts
WITH dated AS (
    SELECT SurveyID, ResponseID,
           (SELECT coalesce(max(version_no), 0) FROM definition_versions v
            WHERE v.SurveyID = f.SurveyID AND fetched_at <= started_at) AS version_no
    FROM respondent_facts f
)
SELECT d.SurveyID, version_no, question_id, QuestionText, count(DISTINCT ResponseID) AS responses
FROM dated d
JOIN final_answers USING (SurveyID, ResponseID)
LEFT JOIN question_texts t ON t.SurveyID = d.SurveyID || '@' || version_no AND t.QID = question_id
WHERE answered AND question_id IS NOT NULL
GROUP BY ALL
