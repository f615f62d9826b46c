-- uses: typed_answers
SELECT SurveyID, question_id,
       (row_number() OVER (PARTITION BY SurveyID, question_id ORDER BY count(*) DESC, term))::INT AS term_rank,
       term, count(*) AS answers
FROM (SELECT SurveyID, question_id, unnest(list_distinct(regexp_extract_all(lower(text), '\pL+'))) AS term
      FROM typed_answers)
WHERE length(term) >= 4
GROUP BY SurveyID, question_id, term
QUALIFY term_rank <= 10
