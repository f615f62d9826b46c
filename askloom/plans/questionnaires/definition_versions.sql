WITH fetches AS (
    SELECT survey_id, fetched_at, NULL AS fetch_id, body FROM survey_definitions
    UNION
    SELECT survey_id, fetched_at, fetch_id, body FROM definition_refetches
)
SELECT survey_id AS SurveyID, fetched_at, doc,
       (row_number() OVER (PARTITION BY survey_id ORDER BY fetched_at, fetch_id NULLS FIRST))::INT AS version_no
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM fetches)
WHERE json_type(doc, '$.result') = 'OBJECT'
