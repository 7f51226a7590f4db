-- Distinct tagged posts per creation year and tag.
WITH e AS (
  SELECT line_no, line FROM post_dump_lines WHERE regexp_matches(line, '^\s*<row\s')),
a AS (
  SELECT line_no,
    CAST(regexp_extract(line, '\sId\s*=\s*"([^"]*)"', 1) AS INTEGER) AS post_id,
    regexp_replace(replace(replace(replace(replace(replace(
      CASE WHEN regexp_matches(line, '\sTags\s*=\s*"([^"]*)"') THEN regexp_extract(line, '\sTags\s*=\s*"([^"]*)"', 1) ELSE '' END,
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '>+$', '') AS t
  FROM e),
posts AS (
  SELECT a.line_no, a.post_id,
    CASE WHEN regexp_matches(e.line, '\sCreationDate\s*=\s*"[0-9]{4}-') THEN CAST(substr(regexp_extract(e.line, '\sCreationDate\s*=\s*"([^"]*)"', 1), 1, 4) AS INTEGER) END AS year,
    CASE WHEN t = '' THEN []::VARCHAR[] ELSE list_transform(string_split(t, '>'), lambda x: regexp_replace(x, '^<', '')) END AS tags
  FROM a JOIN e USING (line_no))
SELECT year, tag, count(DISTINCT post_id)::BIGINT AS posts FROM (
  SELECT year, post_id, unnest(list_distinct(tags)) AS tag FROM posts) GROUP BY 1, 2
