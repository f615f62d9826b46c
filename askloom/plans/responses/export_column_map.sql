-- uses: distinct_records, export_names
WITH headed AS (
    SELECT n.*, replace(r.cells[column_no + 1], '''', '"') AS written,
           CASE WHEN json_valid(written) THEN written END AS doc
    FROM export_names n
    LEFT JOIN distinct_records r ON r.SurveyID = n.SurveyID AND r.use_labels AND r.record_no = 2
    WHERE n.use_labels
)
SELECT SurveyID, column_no, QRecode,
       CASE WHEN json_type(doc, '$.ImportId') = 'VARCHAR' THEN doc ->> '$.ImportId' END AS import_id,
       CASE WHEN contains(import_id, 'QID') THEN import_id ELSE QRecode END AS QID
FROM headed
