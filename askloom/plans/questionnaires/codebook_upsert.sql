-- uses: versioned_codebook
SELECT * EXCLUDE (version_no)
FROM versioned_codebook c
WHERE version_no = (SELECT max(version_no) FROM definition_versions v WHERE v.SurveyID = c.SurveyID)
