-- The price and crude production records that have a numeric value.
-- uses: response_bodies
WITH elements AS (
    SELECT response_id, endpoint, series_id, document ->> '$.response.frequency' AS frequency,
           unnest(records) AS record, generate_subscripts(records, 1)::INTEGER AS record_no
    FROM response_bodies
), picked AS (
    SELECT response_id, record_no,
           CASE endpoint WHEN 'seriesid' THEN 'price' ELSE 'production' END AS feed,
           CASE endpoint WHEN 'seriesid' THEN series_id ELSE record ->> '$.countryRegionId' END AS series_key,
           record ->> '$.period' AS period, record ->> '$.unit' AS unit,
           regexp_replace(record ->> '$.value', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS value
    FROM elements
    WHERE endpoint = 'seriesid'
       OR endpoint = 'international' AND frequency = 'monthly'
          AND (record ->> '$.productId') = '53' AND (record ->> '$.activityId') = '1'
)
SELECT * FROM picked
WHERE series_key IS NOT NULL AND period >= '2010-01'
  AND regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(value AS DOUBLE))
