-- uses: response_bodies
SELECT response_id, endpoint,
       CASE WHEN coalesce(http_status, 0) <> 200 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN records IS NULL THEN 'no_envelope'
            WHEN len(records) = 0 THEN 'no_records' ELSE 'ok' END AS status,
       len(records)::INTEGER AS record_count,
       list_min([record ->> '$.period' FOR record IN records]) AS first_period,
       list_max([record ->> '$.period' FOR record IN records]) AS last_period
FROM response_bodies
