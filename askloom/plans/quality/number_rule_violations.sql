-- uses: answers_with_settings
SELECT SurveyID, ResponseID, QRecode, question_id, TxtRespAnswer,
       CASE WHEN num_value IS NULL THEN 'not_a_number'
            WHEN num_value < try_cast(regexp_extract(min_value, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) THEN 'below_min'
            WHEN num_value > try_cast(regexp_extract(max_value, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) THEN 'above_max'
       END AS violation
FROM answers_with_settings
WHERE content_type = 'ValidNumber' AND NumRespAnswer IS NOT NULL AND violation IS NOT NULL
