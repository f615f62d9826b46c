-- uses: repaired_answer_keys, respondent_facts
WITH conditions AS (
    SELECT SurveyID, QID AS question_id,
           regexp_extract(t.value ->> 'ChoiceLocator', '^q://([^/]+)/SelectableChoice/([^/]+)$', ['source', 'id']) AS choice
    FROM question_objects, json_tree(question -> 'DisplayLogic') t
    WHERE t.type = 'OBJECT' AND (t.value ->> 'Operator') = 'Selected' AND (choice)['source'] != ''
), asked AS (
    SELECT SurveyID, ResponseID, question_id, bool_or(answered) AS answered FROM final_answers GROUP BY ALL
), replayed AS (
    SELECT a.SurveyID, a.ResponseID, a.question_id, a.answered,
           CASE WHEN count(choice) = 0 OR bool_or(repaired_key = choice.source || '-' || choice.id) THEN true
                WHEN bool_or(r.question_id = choice.source AND code IS NULL) THEN NULL
                ELSE false END AS shown
    FROM asked a
    LEFT JOIN conditions USING (SurveyID, question_id)
    LEFT JOIN repaired_answer_keys r ON choice IS NOT NULL AND r.SurveyID = a.SurveyID AND r.ResponseID = a.ResponseID
    GROUP BY ALL
)
SELECT p.SurveyID, ResponseID, question_id, shown, answered,
       CASE WHEN answered AND NOT shown THEN 'answered_hidden'
            WHEN shown AND NOT answered AND force_response = 'ON' AND finished THEN 'skipped_required' END AS violation
FROM replayed p
JOIN respondent_facts USING (SurveyID, ResponseID)
JOIN question_settings s ON s.SurveyID = p.SurveyID AND s.QID = question_id
