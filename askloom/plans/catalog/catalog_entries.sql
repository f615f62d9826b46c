-- uses: readable_pages
SELECT e.value ->> 'id' AS SurveyID,
       e.value ->> 'name' AS Survey_Name,
       CASE WHEN json_type(e.value, '$.isActive') = 'BOOLEAN' THEN (e.value ->> 'isActive') = 'true' END AS IsActive,
       e.value ->> 'creationDate' AS Created,
       e.value ->> 'lastModified' AS LastModified,
       fetched_at, page_id, e.key::INT AS place
FROM readable_pages, json_each(doc, '$.result.elements') e
