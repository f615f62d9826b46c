-- uses: answers_with_settings
WITH codes AS (
    SELECT SurveyID, ResponseID, question_id, min(NumRespAnswer) AS code
    FROM answers_with_settings
    WHERE item = '' AND loop_no = '' AND QuestionType = 'MC' AND Selector IN ('SAVR', 'SAHR', 'DL')
        AND NumRespAnswer != ''
    GROUP BY ALL
), cells AS (
    SELECT SurveyID, a.question_id AS question_a, b.question_id AS question_b, a.code AS code_a, b.code AS code_b,
           count(*) AS responses
    FROM codes a JOIN codes b USING (SurveyID, ResponseID)
    WHERE a.question_id < b.question_id
    GROUP BY ALL
)
SELECT *, responses / sum(responses) OVER with_a AS row_share,
       sum(responses) OVER with_a * sum(responses) OVER with_b / sum(responses) OVER with_both AS expected
FROM cells
WINDOW with_both AS (PARTITION BY SurveyID, question_a, question_b),
       with_a AS (PARTITION BY SurveyID, question_a, question_b, code_a),
       with_b AS (PARTITION BY SurveyID, question_a, question_b, code_b)
