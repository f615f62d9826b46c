-- uses: question_id_fallback
SELECT SurveyID, QRecode, QID,
       if(contains(QID, '_QID'), regexp_replace(QID[strpos(QID, '_QID') + 1:], '-xyValues-[xy]', '', 'g'), QID)
           AS unlooped
FROM question_id_fallback
