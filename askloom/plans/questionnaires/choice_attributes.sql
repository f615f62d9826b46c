-- uses: choice_key
SELECT SurveyID, QID, CQID,
       arg_min(leaf_value, leaf_no) FILTER (attribute = 'Display') AS Display,
       arg_min(leaf_value, leaf_no) FILTER (attribute = 'Image.Display') AS Image_Display,
       arg_min(leaf_value, leaf_no) FILTER (attribute = 'Image.ImageLocation') AS Image_ImageLocation
FROM choice_key
GROUP BY ALL
