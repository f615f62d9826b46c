SELECT DISTINCT survey_id AS SurveyID, use_labels, record_no, recorded_at, cells FROM export_rows
