-- Each response once, with its data array if it has one.
SELECT *, CASE WHEN http_status = 200 AND json_type(document, '$.response.data') = 'ARRAY'
               THEN json_extract(document, '$.response.data[*]') END AS records
FROM (SELECT DISTINCT response_id, endpoint, series_id, http_status,
             CASE WHEN json_valid(body) THEN body END AS document
      FROM api_responses)
