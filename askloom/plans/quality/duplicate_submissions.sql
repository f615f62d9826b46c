-- uses: final_answers, respondent_facts
WITH forms AS (
    SELECT SurveyID, ResponseID, list([QRecode, NumRespAnswer, TxtRespAnswer] ORDER BY QRecode) AS form
    FROM final_answers
    WHERE answered AND question_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT SurveyID, ResponseID, address,
       first_value(ResponseID) OVER (alike ORDER BY ended_at NULLS LAST, ResponseID) AS kept_id,
       count(*) OVER alike AS group_size
FROM forms JOIN respondent_facts USING (SurveyID, ResponseID)
WHERE address IS NOT NULL
WINDOW alike AS (PARTITION BY SurveyID, address, form)
QUALIFY group_size > 1
