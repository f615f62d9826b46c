-- uses: answers_with_settings, respondent_facts
SELECT SurveyID, question_id, strftime(ended_at, '%Y-%m') AS end_month, count(*) AS answers,
       count(*) FILTER (num_value >= 9) AS promoters, count(*) FILTER (num_value <= 6) AS detractors,
       100 * (promoters - detractors) / answers AS score,
       100 * sum(promoters - detractors) OVER so_far / sum(answers) OVER so_far AS score_to_date
FROM answers_with_settings JOIN respondent_facts USING (SurveyID, ResponseID)
WHERE Selector = 'NPS' AND item = '' AND regexp_full_match(NumRespAnswer, '[0-9]|10') AND ended_at IS NOT NULL
GROUP BY SurveyID, question_id, end_month
WINDOW so_far AS (PARTITION BY SurveyID, question_id ORDER BY end_month)
