-- uses: catalog_entries
SELECT SurveyID, Survey_Name, IsActive, Created, LastModified FROM catalog_entries
