-- uses: kept_responses, export_names, missing_markers
WITH cells AS (
    SELECT SurveyID, use_labels, record_no, ResponseID, QRecode, cells[column_no + 1] AS written
    FROM kept_responses JOIN export_names USING (SurveyID, use_labels)
), cleaned AS (
    SELECT * EXCLUDE (written), CASE WHEN written NOT IN (FROM missing_markers) THEN written END AS cell FROM cells
)
SELECT *,
       CASE WHEN cell IS NULL OR regexp_full_match(cell,
                '[\s\v\x85\pZ]*[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?|(?i:inf|infinity|nan))[\s\v\x85\pZ]*')
            THEN cell ELSE '' END AS as_code
FROM cleaned
