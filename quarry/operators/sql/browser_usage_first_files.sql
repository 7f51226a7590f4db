-- Desktop-browser usage per month from the first ten log files only.
WITH firsts AS (SELECT DISTINCT file_name FROM visit_log_lines WHERE NOT contains(file_name, '$folder$') ORDER BY 1 LIMIT 10),
cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines WHERE file_name IN (SELECT file_name FROM firsts)),
v AS (SELECT file_name, line_no, string_split(t, ',') AS f FROM cut WHERE t <> '' AND len(string_split(t, ',')) = 9),
labels AS (
  SELECT a.ua,
    (SELECT label FROM agent_rules r WHERE r.field = 'type' AND regexp_matches(a.ua, r.pattern) ORDER BY rule_no LIMIT 1) AS t0,
    (SELECT label FROM agent_rules r WHERE r.field = 'browser' AND regexp_matches(a.ua, r.pattern) ORDER BY rule_no LIMIT 1) AS b0,
    (SELECT label FROM agent_rules r WHERE r.field = 'os' AND regexp_matches(a.ua, r.pattern) ORDER BY rule_no LIMIT 1) AS o0
  FROM (SELECT DISTINCT f[5] AS ua FROM v) a),
lab AS (SELECT ua, coalesce(t0, CASE WHEN b0 IS NOT NULL THEN 'browser' ELSE 'unknown' END) AS agent_type,
  coalesce(b0, 'unknown') AS browser, coalesce(o0, 'unknown') AS os FROM labels)
SELECT month(d)::INTEGER AS month, browser, os, count(*)::BIGINT AS usage FROM (
  SELECT CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(f[3], 1, 4) <> '0000' THEN try_strptime(f[3], '%Y-%m-%d') END AS d, lab.browser, lab.os, lab.agent_type FROM v JOIN lab ON lab.ua = f[5])
WHERE agent_type = 'browser' AND d IS NOT NULL GROUP BY 1, 2, 3
