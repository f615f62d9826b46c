-- uses: distinct_records, export_names, response_records
WITH usable AS (
    SELECT SurveyID, use_labels FROM export_names WHERE QRecode = 'ResponseID'
), ids AS (
    SELECT SurveyID, ResponseID, count(*) FILTER (use_labels) AS labels, count(*) FILTER (NOT use_labels) AS codes
    FROM response_records GROUP BY ALL
), lone_names AS (
    SELECT SurveyID
    FROM export_names JOIN usable USING (SurveyID, use_labels) GROUP BY SurveyID, QRecode HAVING count(*) = 1
)
SELECT SurveyID,
       SurveyID IN (SELECT SurveyID FROM usable WHERE use_labels) AS has_labels,
       SurveyID IN (SELECT SurveyID FROM usable WHERE NOT use_labels) AS has_codes,
       count(ResponseID) FILTER (labels > 0 AND codes > 0) AS ids_both,
       count(ResponseID) FILTER (codes = 0) AS ids_labels_only,
       count(ResponseID) FILTER (labels = 0) AS ids_codes_only,
       count(ResponseID) FILTER (labels > 1 OR codes > 1) AS repeated_ids,
       coalesce(sum(labels + codes) FILTER (ResponseID IS NULL), 0)::BIGINT AS missing_ids,
       (SELECT count(*) FROM lone_names n WHERE n.SurveyID = s.SurveyID) AS columns_one_side
FROM (SELECT DISTINCT SurveyID FROM distinct_records) s LEFT JOIN ids USING (SurveyID)
GROUP BY SurveyID
