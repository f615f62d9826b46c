-- uses: final_answers
WITH fields AS (
    SELECT SurveyID, ResponseID,
           max(as_time) FILTER (QRecode = 'StartDate' AND as_time::VARCHAR = TxtRespAnswer) AS started_at,
           max(as_time) FILTER (QRecode = 'EndDate' AND as_time::VARCHAR = TxtRespAnswer) AS ended_at,
           max(TxtRespAnswer = 'True') FILTER (QRecode = 'Finished' AND TxtRespAnswer IN ('True', 'False')) AS finished,
           max(TxtRespAnswer) FILTER (QRecode = 'ExternalDataReference') AS panel_ref,
           max(TxtRespAnswer) FILTER (QRecode = 'IPAddress') AS address,
           max(nullif(lower(trim(TxtRespAnswer, ' ')), '')) FILTER (QRecode = 'RecipientEmail') AS email,
           count(DISTINCT question_id) FILTER (answered) AS questions_answered
    FROM (SELECT *, try_strptime(TxtRespAnswer, '%Y-%m-%d %H:%M:%S') AS as_time FROM final_answers)
    GROUP BY ALL
)
SELECT SurveyID, ResponseID, started_at, ended_at,
       CASE WHEN ended_at >= started_at THEN date_diff('second', started_at, ended_at) END AS seconds,
       finished, panel_ref, address, email, questions_answered
FROM fields
