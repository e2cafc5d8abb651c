-- uses: judged_records
SELECT * EXCLUDE (started_at) FROM judged_records WHERE reason IS NOT NULL
