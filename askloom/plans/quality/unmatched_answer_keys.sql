-- uses: final_answers, codebook
SELECT SurveyID, question_id, CQID,
       CASE WHEN SurveyID NOT IN (SELECT SurveyID FROM codebook) THEN 'no_codebook'
            WHEN NOT EXISTS (FROM codebook c WHERE c.SurveyID = a.SurveyID AND c.QID = question_id)
                THEN 'unknown_question'
            WHEN CQID = question_id THEN 'bare_key'
            WHEN ends_with(CQID, '-') OR ends_with(CQID, '-nan') THEN 'no_code'
            ELSE 'unknown_choice' END AS reason,
       count(*) AS cells, count(DISTINCT ResponseID) AS respondents
FROM final_answers a ANTI JOIN codebook USING (SurveyID, CQID)
WHERE answered AND question_id IS NOT NULL
GROUP BY SurveyID, question_id, CQID
