-- uses: question_leaves, question_objects
SELECT l.* REPLACE (
           if(starts_with(l.QPath, 'Labels.'), 'Labels', l.QPath) AS QPath,
           if(starts_with(l.QPath, 'Labels.'), NULL, ChoiceSetting) AS ChoiceSetting,
           if(starts_with(l.QPath, 'Labels.'), question ->> 'Labels', leaf_value) AS leaf_value)
FROM question_leaves l LEFT JOIN question_objects USING (SurveyID, QID)
