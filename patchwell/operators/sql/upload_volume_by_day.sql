-- Files, data lines and the largest file (all lines) per upload day.
WITH per_file AS (
  SELECT f.file_id, CAST(f.uploaded_at AS DATE) AS day,
         count(l.line_no) AS all_lines, count(l.line_no) FILTER (WHERE l.line_no > 1) AS data_lines
  FROM upload_files f LEFT JOIN upload_lines l USING (file_id) GROUP BY f.file_id, f.uploaded_at)
SELECT day, CAST(count(*) AS BIGINT) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines,
       CAST(max(all_lines) AS BIGINT) AS largest_file
FROM per_file GROUP BY day
