-- uses: answers_with_settings
SELECT SurveyID, QRecode, question_id, count(num_value) AS numbers, count(*) - count(num_value) AS not_numbers,
       avg(num_value) AS mean, stddev_samp(num_value) AS std_dev,
       min(num_value) AS minimum, median(num_value) AS median, max(num_value) AS maximum
FROM answers_with_settings
WHERE answered AND (QuestionType = 'Slider' OR content_type = 'ValidNumber')
GROUP BY ALL
