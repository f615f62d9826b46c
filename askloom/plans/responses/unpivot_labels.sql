-- uses: response_cells
SELECT SurveyID, ResponseID, QRecode, cell AS TxtRespAnswer
FROM response_cells WHERE use_labels AND QRecode != 'ResponseID'
