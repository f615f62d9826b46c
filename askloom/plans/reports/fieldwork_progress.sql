-- uses: respondent_facts
WITH ended AS (
    SELECT SurveyID, ended_at::DATE AS ended_on, finished FROM respondent_facts WHERE ended_at IS NOT NULL
), calendar AS (
    SELECT SurveyID, unnest(generate_series(min(ended_on), max(ended_on), INTERVAL 1 DAY))::DATE AS end_day
    FROM ended GROUP BY SurveyID
)
SELECT SurveyID, end_day,
       count(*) FILTER (ended_on = end_day) AS responses,
       count(*) FILTER (ended_on = end_day AND finished) AS completes,
       count(*) FILTER (ended_on <= end_day AND finished) AS running_completes,
       count(*) FILTER (ended_on BETWEEN end_day - 6 AND end_day) AS last_7_days
FROM calendar JOIN ended USING (SurveyID)
GROUP BY ALL
