-- First ten log files in name order, with their line counts.
SELECT file_name, (row_number() OVER (ORDER BY file_name))::INTEGER AS rank, lines FROM (
  SELECT file_name, count(*)::BIGINT AS lines FROM visit_log_lines
  WHERE NOT contains(file_name, '$folder$') GROUP BY 1 ORDER BY 1 LIMIT 10)
