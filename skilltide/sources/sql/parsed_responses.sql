-- The stored replies, with the payload as JSON where it is valid.
SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS body FROM api_responses
