-- uses: question_objects
-- The members of each object directly inside a question, such as its choices or its recodes.
SELECT SurveyID, QID, holder.key AS holder, m.key AS member_id, m.value AS member, m.id AS written_at
FROM question_objects, json_each(question) holder, json_each(holder.value) m
WHERE json_type(question) = 'OBJECT' AND holder.type = 'OBJECT'
