-- Three most frequent country codes per month of year.
WITH cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines),
v AS (SELECT file_name, line_no, string_split(t, ',') AS f FROM cut WHERE t <> '' AND len(string_split(t, ',')) = 9),
c AS (SELECT month(d)::INTEGER AS month, cc AS country_code, count(*)::BIGINT AS visits
  FROM (SELECT CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(f[3], 1, 4) <> '0000' THEN try_strptime(f[3], '%Y-%m-%d') END AS d, f[6] AS cc FROM v) WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT month, rank, country_code, visits FROM (
  SELECT *, (row_number() OVER (PARTITION BY month ORDER BY visits DESC, country_code))::INTEGER AS rank FROM c)
WHERE rank <= 3
