-- uses: response_records
SELECT * FROM response_records
