-- uses: final_answers
SELECT SurveyID, ResponseID, QRecode, QID, NumRespAnswer, TxtRespAnswer, CQID FROM final_answers
