-- uses: responses_before_cutoff
SELECT SurveyID, use_labels, record_no, ResponseID, cells FROM responses_before_cutoff
