-- uses: answers_with_settings, respondent_facts
WITH rated AS (
    SELECT SurveyID, ResponseID, count(DISTINCT num_value) = 1 AS flat
    FROM answers_with_settings
    WHERE QuestionType = 'Matrix'
    GROUP BY SurveyID, ResponseID, question_id, loop_no
    HAVING count(num_value) >= 3
), counted AS (
    SELECT SurveyID, ResponseID, seconds, count(flat) AS grids, count(*) FILTER (flat) AS flat_grids,
           median(seconds::DOUBLE) OVER (PARTITION BY SurveyID) AS median_seconds
    FROM respondent_facts LEFT JOIN rated USING (SurveyID, ResponseID)
    WHERE finished
    GROUP BY SurveyID, ResponseID, seconds
)
SELECT SurveyID, ResponseID, seconds, median_seconds, coalesce(3 * seconds < median_seconds, false) AS is_speeder,
       grids, flat_grids, grids > 0 AND grids = flat_grids AS is_straightliner
FROM counted
