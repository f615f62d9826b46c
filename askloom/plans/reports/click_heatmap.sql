-- uses: final_answers
WITH points AS (
    SELECT SurveyID, question_id,
           floor(min(num_value) FILTER (item = '-xyValues-x') / 50)::BIGINT AS cell_x,
           floor(min(num_value) FILTER (item = '-xyValues-y') / 50)::BIGINT AS cell_y
    FROM final_answers
    GROUP BY SurveyID, ResponseID, question_id, loop_no
)
SELECT *, count(*) AS clicks, clicks / sum(clicks) OVER (PARTITION BY SurveyID, question_id) AS share
FROM points
WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL
GROUP BY SurveyID, question_id, cell_x, cell_y
