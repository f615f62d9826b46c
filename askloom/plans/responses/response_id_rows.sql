-- uses: kept_responses
SELECT SurveyID, ResponseID, 'ResponseID' AS QRecode, ResponseID AS TxtRespAnswer FROM kept_responses WHERE use_labels
