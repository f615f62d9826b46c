-- uses: export_names, export_column_map
SELECT DISTINCT SurveyID, QRecode, import_id, coalesce(QID, QRecode) AS QID
FROM export_names LEFT JOIN export_column_map USING (SurveyID, QRecode)
