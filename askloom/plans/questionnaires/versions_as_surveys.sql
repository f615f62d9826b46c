-- uses: definition_versions
SELECT SurveyID || '@' || version_no AS SurveyID, doc FROM definition_versions
