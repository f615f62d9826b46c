-- uses: versions_as_surveys as readable_definitions, codebook
SELECT v.SurveyID, c.* EXCLUDE (SurveyID), v.fetched_at, v.version_no
FROM codebook c JOIN definition_versions v ON c.SurveyID = v.SurveyID || '@' || v.version_no
