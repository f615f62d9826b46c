-- uses: final_answers, export_column_map, flow_outline
WITH picked AS (
    FROM final_answers WHERE item = '' AND TxtRespAnswer IS NOT NULL
), fields AS (
    SELECT SurveyID, "Field" AS field_name FROM flow_outline INTERSECT SELECT SurveyID, QRecode FROM export_column_map
), broken_down AS (
    SELECT p.SurveyID, p.question_id, field_name,
           coalesce(nullif(lower(trim(f.TxtRespAnswer, ' ')), ''), '(none)') AS category, p.TxtRespAnswer
    FROM picked p
    JOIN fields USING (SurveyID)
    LEFT JOIN final_answers f ON f.SurveyID = p.SurveyID AND f.ResponseID = p.ResponseID AND f.QRecode = field_name
    UNION ALL
    SELECT SurveyID, question_id, '(all)', '(all)', TxtRespAnswer FROM picked
)
SELECT *, count(*) AS picks,
       (sum(picks) OVER (PARTITION BY SurveyID, question_id, field_name, category))::BIGINT AS base,
       picks / base AS share
FROM broken_down
GROUP BY SurveyID, question_id, field_name, category, TxtRespAnswer
