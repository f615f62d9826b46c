-- uses: tracker_records as distinct_records, responses_long
SELECT * FROM responses_long
