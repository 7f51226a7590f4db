-- Each distinct vacancy title with its role and number of lines.
WITH p AS (
  SELECT file_name, line_no, line,
    coalesce(CASE WHEN line <> '' AND json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false) AS parsed
  FROM vacancy_feed),
q AS (SELECT file_name, line_no, parsed, CASE WHEN parsed THEN line ELSE '{}' END AS js FROM p),
d AS (
  SELECT file_name, line_no, parsed,
    CASE WHEN parsed THEN json_extract_string(js, '$.id') END AS vacancy_id,
    CASE WHEN parsed THEN json_extract_string(js, '$.name') END AS name,
    CASE WHEN parsed THEN json_extract_string(js, '$.address.city') END AS city,
    CASE WHEN parsed AND json_type(js, '$.salary.from') IN ('BIGINT', 'UBIGINT') THEN json_extract(js, '$.salary.from')::BIGINT END AS salary_from,
    CASE WHEN parsed AND json_type(js, '$.salary.to') IN ('BIGINT', 'UBIGINT') THEN json_extract(js, '$.salary.to')::BIGINT END AS salary_to,
    CASE WHEN parsed THEN json_extract_string(js, '$.salary.currency') END AS currency,
    parsed AND coalesce(json_type(js, '$.name') <> 'NULL', false)
      AND coalesce(json_type(js, '$.address') <> 'NULL', false)
      AND coalesce(json_type(js, '$.salary') <> 'NULL', false) AS has_fields
  FROM q),
c AS (
  SELECT *, coalesce(salary_from, 0) AS lo, coalesce(salary_to, 0) AS hi,
    CASE WHEN contains(lower(name), 'developer') OR contains(lower(name), 'программист') OR contains(lower(name), 'разработчик') THEN 'developer'
         WHEN contains(lower(name), 'designer') OR contains(lower(name), 'дизайнер') THEN 'designer'
         WHEN contains(lower(name), 'system administrator') OR contains(lower(name), 'системный администратор') THEN 'admin'
         ELSE 'other' END AS position
  FROM d),
m AS (
  SELECT *, greatest(CASE WHEN lo > 0 AND hi > 0 THEN (lo + hi) // 2 ELSE greatest(lo, hi) END, 0) AS mid FROM c),
u AS (
  SELECT *, CASE WHEN currency = 'USD' THEN mid WHEN currency = 'RUR' THEN mid // 64 ELSE 0 END AS salary_usd,
    CASE WHEN NOT parsed THEN 'unparsable'
         WHEN NOT has_fields THEN 'missing_field'
         WHEN city IS NULL OR currency IS NULL THEN 'missing_city_or_currency'
         WHEN city = '' THEN 'empty_city'
         WHEN position = 'other' THEN 'other_position'
         WHEN (CASE WHEN currency = 'USD' THEN mid WHEN currency = 'RUR' THEN mid // 64 ELSE 0 END) <= 0 THEN 'no_salary'
    END AS reason
  FROM m),
ok AS (SELECT * FROM u WHERE reason IS NULL)
SELECT name, position, count(*)::BIGINT AS vacancies FROM c WHERE parsed AND name IS NOT NULL GROUP BY 1, 2
