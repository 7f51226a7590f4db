-- Well-formed visits per month of year; undated visits under a null month.
WITH cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines),
v AS (SELECT file_name, line_no, string_split(t, ',') AS f FROM cut WHERE t <> '' AND len(string_split(t, ',')) = 9)
SELECT month(d)::INTEGER AS month, count(*)::BIGINT AS visits FROM (SELECT CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(f[3], 1, 4) <> '0000' THEN try_strptime(f[3], '%Y-%m-%d') END AS d FROM v) GROUP BY 1
