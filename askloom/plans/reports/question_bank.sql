-- uses: final_answers, question_texts, question_settings
WITH answering AS (
    SELECT SurveyID, question_id AS QID, count(DISTINCT ResponseID) AS people
    FROM final_answers WHERE answered GROUP BY ALL
)
SELECT regexp_replace(lower(QuestionText), '[\s\v\x85\pZ]+', ' ', 'g') AS wording, QuestionType,
       count(DISTINCT SurveyID) AS surveys, count(*) AS questions, min(SurveyID) AS first_survey,
       coalesce(sum(people), 0)::BIGINT AS answers
FROM question_texts JOIN question_settings USING (SurveyID, QID) LEFT JOIN answering USING (SurveyID, QID)
WHERE QuestionText != '' AND QuestionType IS NOT NULL
GROUP BY ALL
HAVING surveys >= 2
