-- Failed API calls counted per endpoint and error code, rate-limit codes marked retryable.
SELECT endpoint, json_extract_string(body, '$.error') AS error, count(*) AS failures,
    json_extract_string(body, '$.error') IN ('error_rate_limit', 'ads.rate_limit.exceed_api') AS retryable,
    min(response_id) AS first_response_id
FROM api_responses
WHERE coalesce(json_extract_string(body, '$.error'), '') <> ''
GROUP BY endpoint, json_extract_string(body, '$.error')
