-- uses: question_crosstabs
WITH grid AS (
    SELECT SurveyID, question_a, question_b, code_a, code_b, coalesce(responses, 0) AS observed,
           row_total * column_total / sum(responses) OVER (PARTITION BY SurveyID, question_a, question_b) AS due
    FROM (SELECT SurveyID, question_a, question_b, code_a, sum(responses) AS row_total
          FROM question_crosstabs GROUP BY ALL)
    JOIN (SELECT SurveyID, question_a, question_b, code_b, sum(responses) AS column_total
          FROM question_crosstabs GROUP BY ALL)
         USING (SurveyID, question_a, question_b)
    LEFT JOIN question_crosstabs USING (SurveyID, question_a, question_b, code_a, code_b)
), sums AS (
    SELECT SurveyID, question_a, question_b, sum(observed)::BIGINT AS responses,
           count(DISTINCT code_a) AS r, count(DISTINCT code_b) AS c, sum((observed - due) ^ 2 / due) AS chi_square
    FROM grid GROUP BY ALL
)
SELECT SurveyID, question_a, question_b, responses, (r - 1) * (c - 1) AS degrees, chi_square,
       sqrt(chi_square / (responses * (least(r, c) - 1))) AS cramers_v
FROM sums
WHERE r >= 2 AND c >= 2
