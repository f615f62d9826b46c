-- uses: responses_long
SELECT SurveyID, QID, CQID, count(*) AS cells FROM responses_long GROUP BY ALL
