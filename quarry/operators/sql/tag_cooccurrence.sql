-- Distinct posts carrying each unordered pair of different tags.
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
  SELECT line_no, post_id,
    CASE WHEN t = '' THEN []::VARCHAR[] ELSE list_transform(string_split(t, '>'), lambda x: regexp_replace(x, '^<', '')) END AS tags
  FROM a),
pairs AS (
  SELECT line_no, post_id, generate_subscripts(tags, 1)::INTEGER AS position, unnest(tags) AS tag
  FROM posts WHERE len(tags) >= 2),
vocab AS (
  SELECT tag, (row_number() OVER (ORDER BY tag COLLATE "C"))::INTEGER AS tag_id, posts FROM (
    SELECT tag, count(DISTINCT post_id)::BIGINT AS posts FROM pairs GROUP BY 1)),
s AS (SELECT DISTINCT post_id, tag FROM pairs)
SELECT x.tag AS tag_a, y.tag AS tag_b, count(*)::BIGINT AS posts
FROM s x JOIN s y ON x.post_id = y.post_id AND x.tag COLLATE "C" < y.tag COLLATE "C" GROUP BY 1, 2
