-- uses: final_answers, export_column_map, respondent_facts
WITH steps AS (
    SELECT SurveyID, question_id,
           (row_number() OVER (PARTITION BY SurveyID ORDER BY min(column_no) NULLS LAST, question_id))::INT AS step
    FROM final_answers LEFT JOIN export_column_map USING (SurveyID, QRecode)
    WHERE question_id IS NOT NULL
    GROUP BY SurveyID, question_id
), taken AS (
    SELECT SurveyID, ResponseID, list(step) AS answered_steps, max(step) AS last_step
    FROM final_answers JOIN steps USING (SurveyID, question_id)
    WHERE answered
    GROUP BY ALL
)
SELECT SurveyID, question_id, step,
       count(*) FILTER (finished OR last_step >= step) AS reached,
       count(*) FILTER (list_contains(answered_steps, step)) AS answered,
       count(*) FILTER (finished IS NOT TRUE AND last_step = step) AS stopped,
       (reached - answered) / nullif(reached, 0) AS skip_rate
FROM steps JOIN respondent_facts USING (SurveyID) LEFT JOIN taken USING (SurveyID, ResponseID)
GROUP BY SurveyID, question_id, step
