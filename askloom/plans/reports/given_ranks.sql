-- uses: answers_with_settings
SELECT SurveyID, question_id, ResponseID, loop_no, item[2:] AS choice_id, min(num_value) AS place
FROM answers_with_settings
WHERE QuestionType = 'RO' AND regexp_full_match(item, '-[0-9]+') AND num_value IS NOT NULL
GROUP BY ALL
