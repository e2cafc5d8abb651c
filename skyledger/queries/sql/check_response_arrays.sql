-- uses: response_variables
SELECT * EXCLUDE (elements) FROM response_variables WHERE actual_length IS DISTINCT FROM expected_length
