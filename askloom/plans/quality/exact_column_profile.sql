-- uses: final_answers
SELECT SurveyID, QRecode, count(*) AS cells, count(TxtRespAnswer) AS filled, count(num_value) AS numbers,
       max(length(TxtRespAnswer))::INT AS longest, count(DISTINCT TxtRespAnswer) AS distinct_labels
FROM final_answers
GROUP BY ALL
