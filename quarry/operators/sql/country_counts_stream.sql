-- Final per-country counts of the visit-line stream (equal to the batch counts).
WITH cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines),
v AS (SELECT file_name, line_no, string_split(t, ',') AS f FROM cut WHERE t <> '' AND len(string_split(t, ',')) = 9)
SELECT f[6] AS country_code, count(*)::BIGINT AS visits FROM v GROUP BY 1
