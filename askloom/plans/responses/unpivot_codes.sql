-- uses: response_cells
SELECT SurveyID, ResponseID, QRecode, as_code AS NumRespAnswer
FROM response_cells
WHERE NOT use_labels AND QRecode != 'ResponseID'
