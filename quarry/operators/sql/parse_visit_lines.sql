-- Well-formed visit lines split into their nine text fields.
WITH cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines),
v AS (SELECT file_name, line_no, string_split(t, ',') AS f FROM cut WHERE t <> '' AND len(string_split(t, ',')) = 9)
SELECT file_name, line_no, f[1] AS source_ip, f[2] AS dest_url, f[3] AS visit_date,
  f[4] AS ad_revenue, f[5] AS user_agent, f[6] AS country_code, f[7] AS language_code,
  f[8] AS search_word, f[9] AS duration FROM v
