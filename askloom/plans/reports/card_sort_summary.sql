-- uses: final_answers
WITH placed AS (
    SELECT SurveyID, question_id, split_part(item, '-', 2) AS choice_id, TxtRespAnswer AS box,
           (SELECT min(r.num_value) FROM final_answers r
            WHERE r.SurveyID = g.SurveyID AND r.ResponseID = g.ResponseID AND r.question_id = g.question_id
              AND r.loop_no = g.loop_no AND r.item = replace(g.item, 'Group', 'Rank')) AS place
    FROM final_answers g
    WHERE regexp_full_match(item, '-[0-9]+-Group') AND TxtRespAnswer IS NOT NULL
)
SELECT SurveyID, question_id, choice_id, box, count(*) AS placements,
       placements / sum(placements) OVER (PARTITION BY SurveyID, question_id, choice_id) AS share,
       avg(place) AS mean_rank
FROM placed
GROUP BY SurveyID, question_id, choice_id, box
