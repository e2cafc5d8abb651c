-- uses: response_records
SELECT * EXCLUDE (response_id, fetched_at, deciding) FROM response_records WHERE deciding
