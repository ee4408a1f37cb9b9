"""The loader's rules stated in plain SQL over the ``upload_lines`` table, as a check of the
DataFrame implementation. ``PARSED_UPLOAD_LINES`` is a common table expression that later
statements build on."""

PARSED_UPLOAD_LINES = r"""
WITH split AS (
  SELECT file_id, line_no,
    list_transform(
      regexp_extract_all(
        ',' || CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
        ',((?:[^,"]+|"[^"]*(?:"|$))*)', 1),
      lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2
                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM upload_lines WHERE line_no > 1
),
parsed AS (
  SELECT file_id, line_no,
    CASE WHEN len(fields) = 4 THEN fields[1] END AS raw_art_id,
    CASE WHEN len(fields) = 4 THEN fields[2] END AS raw_new_phone,
    CASE WHEN len(fields) = 4 THEN fields[3] END AS raw_new_address,
    CASE WHEN len(fields) = 4 THEN fields[4] END AS raw_new_birthdate,
    CASE
      WHEN len(fields) <> 4 THEN 'field count'
      WHEN fields[1] = '\N' THEN 'missing identifier'
      WHEN length(fields[1]) > 50 OR length(fields[2]) > 50 OR length(fields[3]) > 255 THEN 'too long'
      WHEN NOT (fields[4] = '' OR fields[4] = '\N'
                OR (regexp_full_match(trim(fields[4], ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    AND try_cast(trim(fields[4], ' ') AS DATE) IS NOT NULL)) THEN 'invalid date'
    END AS reject_reason
  FROM split
),
batch AS (
  SELECT file_id, line_no,
    NULLIF(raw_art_id, '\N') AS art_id,
    NULLIF(raw_new_phone, '\N') AS new_phone,
    NULLIF(raw_new_address, '\N') AS new_address,
    CASE WHEN regexp_full_match(trim(raw_new_birthdate, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_cast(trim(raw_new_birthdate, ' ') AS DATE) END AS new_birthdate
  FROM parsed WHERE reject_reason IS NULL
)
"""

LOAD_UPLOAD_LINES_SQL = PARSED_UPLOAD_LINES + """
SELECT file_id, line_no, art_id, new_phone, new_address, new_birthdate FROM batch
"""

QUARANTINE_UPLOAD_REJECTS_SQL = PARSED_UPLOAD_LINES + """
SELECT file_id, line_no, raw_art_id AS art_id, raw_new_phone AS new_phone,
       raw_new_address AS new_address, raw_new_birthdate AS new_birthdate, reject_reason
FROM parsed WHERE reject_reason IS NOT NULL
"""

REJECT_REASONS_PER_FILE_SQL = PARSED_UPLOAD_LINES + """
SELECT file_id, reject_reason, CAST(count(*) AS BIGINT) AS lines
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY file_id, reject_reason
"""

BUSIEST_ART_IDS_SQL = PARSED_UPLOAD_LINES + """
, counts AS (SELECT lower(rtrim(art_id, ' ')) AS art_key, CAST(count(*) AS BIGINT) AS lines
             FROM batch GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, art_key) AS INTEGER) AS rank, art_key, lines,
       lines / (SELECT count(*) FROM batch) AS share
FROM counts ORDER BY lines DESC, art_key LIMIT 20
"""

APPROX_FREQUENT_ART_IDS_SQL = PARSED_UPLOAD_LINES + """
SELECT lower(rtrim(art_id, ' ')) AS art_key, CAST(count(*) AS BIGINT) AS lines
FROM batch GROUP BY 1
HAVING count(*) >= 0.005 * (SELECT count(*) FROM batch)
"""

UPLOADS_BY_USER_DAY_SQL = PARSED_UPLOAD_LINES + """
, per_file AS (
  SELECT f.file_id, f.uploaded_by, CAST(f.uploaded_at AS DATE) AS day,
    (SELECT count(*) FROM upload_lines l WHERE l.file_id = f.file_id AND l.line_no > 1) AS data_lines,
    (SELECT count(*) FROM parsed p WHERE p.file_id = f.file_id AND p.reject_reason IS NULL) AS accepted,
    (SELECT count(*) FROM parsed p WHERE p.file_id = f.file_id AND p.reject_reason IS NOT NULL) AS rejected
  FROM upload_files f)
SELECT uploaded_by, day, CAST(count(*) AS BIGINT) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines,
       CAST(sum(accepted) AS BIGINT) AS accepted, CAST(sum(rejected) AS BIGINT) AS rejected
FROM per_file GROUP BY uploaded_by, day
"""
