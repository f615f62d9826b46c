-- uses: final_answers, codebook
SELECT SurveyID, ResponseID, QRecode, CQID, NumRespAnswer, TxtRespAnswer, c.QID IS NOT NULL AS matched,
       BlockDescription, QuestionText, QuestionType, Display
FROM final_answers LEFT JOIN codebook c USING (SurveyID, CQID)
WHERE answered AND question_id IS NOT NULL
