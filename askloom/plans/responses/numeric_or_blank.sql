-- uses: last_takes as kept_responses, response_cells
SELECT SurveyID, ResponseID, QRecode, cell AS raw_code, as_code AS NumRespAnswer
FROM response_cells
WHERE NOT use_labels AND QRecode != 'ResponseID' AND cell IS NOT NULL
