-- Well-formed visits per agent type.
WITH cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines),
v AS (SELECT file_name, line_no, string_split(t, ',') AS f FROM cut WHERE t <> '' AND len(string_split(t, ',')) = 9),
labels AS (
  SELECT a.ua,
    (SELECT label FROM agent_rules r WHERE r.field = 'type' AND regexp_matches(a.ua, r.pattern) ORDER BY rule_no LIMIT 1) AS t0,
    (SELECT label FROM agent_rules r WHERE r.field = 'browser' AND regexp_matches(a.ua, r.pattern) ORDER BY rule_no LIMIT 1) AS b0,
    (SELECT label FROM agent_rules r WHERE r.field = 'os' AND regexp_matches(a.ua, r.pattern) ORDER BY rule_no LIMIT 1) AS o0
  FROM (SELECT DISTINCT f[5] AS ua FROM v) a),
lab AS (SELECT ua, coalesce(t0, CASE WHEN b0 IS NOT NULL THEN 'browser' ELSE 'unknown' END) AS agent_type,
  coalesce(b0, 'unknown') AS browser, coalesce(o0, 'unknown') AS os FROM labels)
SELECT lab.agent_type, count(*)::BIGINT AS visits FROM v JOIN lab ON lab.ua = f[5] GROUP BY 1
