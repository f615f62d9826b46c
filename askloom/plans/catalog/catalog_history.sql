-- uses: catalog_entries
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY SurveyID ORDER BY fetched_at, page_id, place) AS overall,
           row_number() OVER (PARTITION BY SurveyID, Survey_Name, IsActive ORDER BY fetched_at, page_id, place) AS alike
    FROM catalog_entries
    WHERE SurveyID IS NOT NULL
), runs AS (
    SELECT SurveyID, Survey_Name, IsActive, min(overall) AS first_no, min(fetched_at) AS valid_from,
           count(*) AS sightings
    FROM numbered
    GROUP BY SurveyID, Survey_Name, IsActive, overall - alike
)
SELECT SurveyID, (row_number() OVER w)::INT AS version_no, Survey_Name, IsActive,
       valid_from, lead(valid_from) OVER w AS valid_to, sightings
FROM runs
WINDOW w AS (PARTITION BY SurveyID ORDER BY first_no)
