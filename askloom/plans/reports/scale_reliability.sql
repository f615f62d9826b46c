-- uses: answers_with_settings
WITH ratings AS (
    SELECT *, count(DISTINCT QRecode) OVER (PARTITION BY SurveyID, question_id) AS statements
    FROM answers_with_settings
    WHERE QuestionType = 'Matrix' AND loop_no = '' AND regexp_full_match(item, '-[0-9]+')
), complete AS (
    SELECT *, sum(num_value) OVER response AS total
    FROM ratings
    WHERE num_value IS NOT NULL AND TxtRespAnswer IS NOT NULL
    WINDOW response AS (PARTITION BY SurveyID, question_id, ResponseID)
    QUALIFY count(*) OVER response = statements
), spreads AS (
    SELECT SurveyID, question_id, statements, count(*) AS responses, var_samp(num_value) AS own,
           var_samp(total) AS of_total
    FROM complete GROUP BY SurveyID, question_id, statements, QRecode
)
SELECT SurveyID, question_id, statements, responses,
       statements / (statements - 1) * (1 - sum(own) / nullif(max(of_total), 0)) AS alpha
FROM spreads
WHERE statements >= 2 AND responses >= 2
GROUP BY SurveyID, question_id, statements, responses
