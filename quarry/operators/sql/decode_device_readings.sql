-- Valid device readings decoded from topic records.
WITH r AS (
  SELECT partition, "offset", "timestamp" AS arrival, value,
    CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS s FROM device_status_records),
j AS (
  SELECT *, coalesce(CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT'
    AND NOT regexp_matches(s, '[:\[,]\s*[+-]?(NaN|Infinity)\s*[,}\]]') ELSE false END, false) AS obj FROM r),
k AS (
  SELECT *, CASE WHEN obj THEN s ELSE '{}' END AS js FROM j),
c AS (
  SELECT partition, "offset", arrival, s,
    CASE WHEN value IS NULL THEN 'no_payload'
         WHEN NOT obj THEN 'bad_json'
         WHEN len(list_filter(json_keys(js), lambda x: x NOT IN ('timestamp', 'device', 'value'))) > 0 THEN 'unknown_field'
         WHEN coalesce(json_type(js, '$.value'), 'NULL') = 'NULL' THEN 'no_value'
         WHEN json_type(js, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'ok'
         WHEN json_type(js, '$.value') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(js, '$.value'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(json_extract_string(js, '$.value') AS DOUBLE)) THEN 'ok'
         ELSE 'bad_value' END AS reason,
    TRY_CAST(json_extract_string(js, '$.value') AS DOUBLE) AS v,
    TRY_CAST(json_extract_string(js, '$.timestamp') AS BIGINT) AS ts,
    json_extract_string(js, '$.device') AS device
  FROM k),
ok AS (SELECT * FROM c WHERE reason = 'ok')
SELECT partition, "offset", arrival, make_timestamp(coalesce(ts, 0) * 1000) AS event_time, device, v AS value FROM ok
