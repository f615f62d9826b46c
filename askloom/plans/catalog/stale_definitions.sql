-- uses: catalog_upsert, definition_versions
WITH dated AS (
    SELECT SurveyID,
           CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = LastModified THEN parsed END AS modified_at,
           (SELECT max(fetched_at) FROM definition_versions v WHERE v.SurveyID = c.SurveyID) AS definition_at
    FROM (SELECT *, try_strptime(LastModified, '%Y-%m-%dT%H:%M:%SZ') AS parsed FROM catalog_upsert) c
)
SELECT SurveyID,
       CASE WHEN definition_at IS NULL THEN 'no_definition'
            WHEN modified_at IS NULL THEN 'unknown'
            WHEN modified_at > definition_at THEN 'modified' END AS reason,
       modified_at, definition_at
FROM dated
WHERE reason IS NOT NULL
