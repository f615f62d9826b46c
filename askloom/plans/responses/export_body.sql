-- uses: response_records
SELECT SurveyID, use_labels, record_no, ResponseID, cells FROM response_records
