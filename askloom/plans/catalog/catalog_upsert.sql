-- uses: catalog_entries
SELECT SurveyID, Survey_Name, IsActive, Created, LastModified,
       min(fetched_at) OVER (PARTITION BY SurveyID) AS first_seen,
       max(fetched_at) OVER (PARTITION BY SurveyID) AS last_seen
FROM catalog_entries
WHERE SurveyID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY SurveyID ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
