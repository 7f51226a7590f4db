-- Visits and ad revenue per eight-character source-IP prefix.
WITH cut AS (SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS t FROM visit_log_lines),
v AS (SELECT file_name, line_no, string_split(t, ',') AS f FROM cut WHERE t <> '' AND len(string_split(t, ',')) = 9)
SELECT substr(f[1], 1, 8) AS source_prefix, count(*)::BIGINT AS visits,
  count(TRY_CAST(f[4] AS DOUBLE))::BIGINT AS priced_visits, coalesce(sum(TRY_CAST(f[4] AS DOUBLE)), 0.0)::DOUBLE AS ad_revenue
FROM v GROUP BY 1
