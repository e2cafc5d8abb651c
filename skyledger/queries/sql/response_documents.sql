SELECT DISTINCT *, if(status = 200 AND json_valid(body), body, NULL) AS document FROM api_responses
