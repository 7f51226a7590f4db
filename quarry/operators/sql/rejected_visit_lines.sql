-- Lines that do not split into exactly nine fields, with their field count.
WITH cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines)
SELECT file_name, line_no, line, fields FROM (
  SELECT file_name, line_no, line,
    (CASE WHEN t = '' THEN 0 ELSE len(string_split(t, ',')) END)::INTEGER AS fields FROM cut)
WHERE fields <> 9
