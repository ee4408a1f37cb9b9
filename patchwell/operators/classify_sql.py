"""Resolution and classification rules stated in plain SQL over the tables, as a check of the
DataFrame implementation. Statements build on the loader's ``PARSED_UPLOAD_LINES``."""

from patchwell.sources.upload_lines_sql import PARSED_UPLOAD_LINES


def _classified(run_date: str) -> str:
    """Common table expressions ending in ``classified``: every accepted line with its patient,
    stored birthdate and three statuses, judged with the given run-date expression."""
    return PARSED_UPLOAD_LINES + f"""
, ids AS (
  SELECT lower(rtrim(identifier, ' ')) AS k, min(patient_id) AS patient_id,
         count(DISTINCT patient_id) AS candidates
  FROM patient_identifier WHERE identifier_type = 4 AND voided = 0 GROUP BY 1),
resolved AS (
  SELECT b.*, ids.patient_id, CAST(coalesce(ids.candidates, 0) AS BIGINT) AS candidates,
         {run_date} AS run_date
  FROM batch b LEFT JOIN ids ON ids.k = lower(rtrim(b.art_id, ' '))
  LEFT JOIN upload_files uf ON uf.file_id = b.file_id),
phones AS (
  SELECT DISTINCT person_id, lower(rtrim(value, ' ')) AS k FROM person_attribute
  WHERE person_attribute_type_id = 8 AND voided = 0),
addrs AS (
  SELECT DISTINCT person_id, lower(rtrim(trim(coalesce(address2, address1), ' '), ' ')) AS k
  FROM person_address WHERE voided = 0 AND preferred = 1),
joined AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM phones p WHERE p.person_id = r.patient_id
            AND p.k = lower(rtrim(r.new_phone, ' '))) AS phone_match,
    EXISTS (SELECT 1 FROM addrs a WHERE a.person_id = r.patient_id
            AND a.k = lower(rtrim(trim(r.new_address, ' '), ' '))) AS addr_match,
    pe.person_id IS NOT NULL AS has_person, pe.birthdate AS stored_birthdate
  FROM resolved r LEFT JOIN person pe ON pe.person_id = r.patient_id),
classified AS (
  SELECT file_id, line_no, art_id, new_phone, new_address, new_birthdate, patient_id, candidates,
    CASE WHEN new_phone IS NULL OR trim(new_phone, ' ') = '' THEN 'no update needed'
         WHEN patient_id IS NULL THEN 'failed, invalid ART ID'
         WHEN strlen(trim(new_phone, ' ')) <> 11
           THEN 'failed, phone number shorter or longer than the standard'
         WHEN NOT starts_with(trim(new_phone, ' '), '0') THEN 'failed, phone number must start with 0'
         WHEN phone_match THEN 'skipped, matches current'
         ELSE 'ready for update' END AS phone_status,
    CASE WHEN new_address IS NULL OR trim(new_address, ' ') = '' THEN 'no update needed'
         WHEN patient_id IS NULL THEN 'failed, invalid ART ID'
         WHEN addr_match THEN 'skipped, matches current'
         ELSE 'ready for update' END AS address_status,
    CASE WHEN new_birthdate IS NULL THEN 'no update needed'
         WHEN patient_id IS NULL THEN 'failed, invalid ART ID'
         WHEN new_birthdate > run_date THEN 'failed, birthdate cannot be in the future'
         WHEN year(new_birthdate) < 1900 THEN 'failed, birthdate too far in the past'
         WHEN NOT has_person THEN 'pending'
         WHEN new_birthdate = stored_birthdate THEN 'skipped, matches current'
         ELSE 'ready for update' END AS birthdate_status,
    CASE WHEN has_person THEN strftime(stored_birthdate, '%Y-%m-%d') END AS old_birthdate
  FROM joined)
"""


CLASSIFIED_AT_DEFAULT_DATE = _classified("DATE '2025-07-01'")
CLASSIFIED_AT_UPLOAD_DAY = _classified("CAST(uf.uploaded_at AS DATE)")

RESOLVE_ART_IDS_SQL = CLASSIFIED_AT_DEFAULT_DATE + """
SELECT file_id, line_no, patient_id, candidates FROM classified
"""

CLASSIFY_UPLOAD_LINES_SQL = CLASSIFIED_AT_DEFAULT_DATE + """
SELECT file_id, line_no, patient_id, phone_status, address_status, birthdate_status, old_birthdate
FROM classified
"""

_SUPPLIED_FIELDS = """
, fields AS (
  SELECT file_id, patient_id, 'Phone' AS update_type, phone_status AS status FROM classified
  WHERE new_phone IS NOT NULL AND trim(new_phone, ' ') <> ''
  UNION ALL
  SELECT file_id, patient_id, 'Address', address_status FROM classified
  WHERE new_address IS NOT NULL AND trim(new_address, ' ') <> ''
  UNION ALL
  SELECT file_id, patient_id, 'Birthdate', birthdate_status FROM classified
  WHERE new_birthdate IS NOT NULL)
"""

FAILURE_ANALYSIS_SQL = CLASSIFIED_AT_DEFAULT_DATE + """
, statuses AS (
  SELECT file_id, patient_id, 'Phone' AS update_type, phone_status AS status FROM classified
  UNION ALL SELECT file_id, patient_id, 'Address', address_status FROM classified
  UNION ALL SELECT file_id, patient_id, 'Birthdate', birthdate_status FROM classified)
SELECT update_type, status, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM statuses WHERE starts_with(status, 'failed') GROUP BY update_type, status
"""

UNCHANGED_SHARE_PER_FILE_SQL = CLASSIFIED_AT_DEFAULT_DATE + _SUPPLIED_FIELDS + """
, per_file AS (SELECT file_id, count(*) AS lines FROM classified GROUP BY file_id),
f AS (SELECT file_id, count(*) AS supplied,
             count(*) FILTER (WHERE status = 'skipped, matches current') AS unchanged
      FROM fields GROUP BY file_id)
SELECT p.file_id, CAST(p.lines AS BIGINT) AS lines, CAST(coalesce(f.supplied, 0) AS BIGINT) AS supplied,
       CAST(coalesce(f.unchanged, 0) AS BIGINT) AS unchanged,
       CASE WHEN coalesce(f.supplied, 0) > 0 THEN f.unchanged / f.supplied END AS unchanged_share
FROM per_file p LEFT JOIN f USING (file_id)
"""

FAILURE_RATE_BY_LOCATION_SQL = CLASSIFIED_AT_DEFAULT_DATE + _SUPPLIED_FIELDS + """
, per_file AS (
  SELECT file_id, count(*) AS supplied, count(*) FILTER (WHERE starts_with(status, 'failed')) AS failed
  FROM fields GROUP BY file_id),
per_location AS (
  SELECT uf.location_id, CAST(coalesce(sum(p.supplied), 0) AS BIGINT) AS supplied,
         CAST(coalesce(sum(p.failed), 0) AS BIGINT) AS failed
  FROM upload_files uf LEFT JOIN per_file p USING (file_id) GROUP BY uf.location_id)
SELECT l.location_id, fac.name, l.supplied, l.failed,
       CASE WHEN l.supplied > 0 THEN l.failed / l.supplied END AS failure_rate
FROM per_location l LEFT JOIN facility fac USING (location_id)
"""

SUMMARY_PER_FILE_SQL = CLASSIFIED_AT_UPLOAD_DAY + """
, finalized AS (
  SELECT file_id, new_phone, new_address, new_birthdate,
    replace(phone_status, 'ready for update', 'updated successfully') AS phone_status,
    replace(address_status, 'ready for update', 'updated successfully') AS address_status,
    replace(birthdate_status, 'ready for update', 'updated successfully') AS birthdate_status
  FROM classified),
per_field AS (
  SELECT file_id, 'Phone Updates' AS update_category, new_phone IS NOT NULL AS supplied, phone_status AS status
  FROM finalized
  UNION ALL SELECT file_id, 'Address Updates', new_address IS NOT NULL, address_status FROM finalized
  UNION ALL SELECT file_id, 'Birthdate Updates', new_birthdate IS NOT NULL, birthdate_status FROM finalized),
summaries AS (
SELECT file_id, update_category,
  CAST(count(*) FILTER (WHERE supplied) AS BIGINT) AS total_attempts,
  CAST(sum(CASE WHEN status = 'updated successfully' THEN 1 ELSE 0 END) FILTER (WHERE supplied) AS BIGINT) AS successful_updates,
  CAST(sum(CASE WHEN starts_with(status, 'skipped') THEN 1 ELSE 0 END) FILTER (WHERE supplied) AS BIGINT) AS skipped_updates,
  CAST(sum(CASE WHEN starts_with(status, 'failed') THEN 1 ELSE 0 END) FILTER (WHERE supplied) AS BIGINT) AS failed_updates,
  CAST(sum(CASE WHEN status = 'no update needed' THEN 1 ELSE 0 END) FILTER (WHERE supplied) AS BIGINT) AS no_update_needed
FROM per_field GROUP BY file_id, update_category)
SELECT file_id, update_category, coalesce(total_attempts, 0) AS total_attempts, successful_updates,
  skipped_updates, failed_updates, no_update_needed
FROM (SELECT DISTINCT file_id FROM upload_lines)
CROSS JOIN (VALUES ('Phone Updates'), ('Address Updates'), ('Birthdate Updates')) AS c(update_category)
LEFT JOIN summaries USING (file_id, update_category)
"""

ACTIVITY_BY_DAY_RANGE_SQL = CLASSIFIED_AT_UPLOAD_DAY + """
, rows AS (
  SELECT c.file_id, uf.uploaded_at AS date_processed, f.update_type,
         replace(f.status, 'ready for update', 'updated successfully') AS status
  FROM (SELECT file_id, 'Phone' AS update_type, phone_status AS status FROM classified
        WHERE new_phone IS NOT NULL AND trim(new_phone, ' ') <> ''
        UNION ALL SELECT file_id, 'Address', address_status FROM classified
        WHERE new_address IS NOT NULL AND trim(new_address, ' ') <> ''
        UNION ALL SELECT file_id, 'Birthdate', birthdate_status FROM classified
        WHERE new_birthdate IS NOT NULL) f
  JOIN (SELECT DISTINCT file_id FROM classified) c USING (file_id)
  JOIN upload_files uf ON uf.file_id = c.file_id)
SELECT strftime(date_processed, '%Y-%m-%d') AS update_date, update_type,
       CAST(count(*) AS BIGINT) AS total_updates,
       CAST(count(*) FILTER (WHERE status = 'updated successfully') AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE starts_with(status, 'skipped')) AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE starts_with(status, 'failed')) AS BIGINT) AS failed
FROM rows GROUP BY 1, 2 ORDER BY update_date DESC, update_type
"""

BATCH_REPEATED_PATIENTS_SQL = CLASSIFIED_AT_DEFAULT_DATE + """
SELECT file_id, patient_id, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS first_line,
       max(line_no) AS last_line
FROM classified WHERE patient_id IS NOT NULL GROUP BY file_id, patient_id HAVING count(*) >= 2
"""

CONFLICTING_BATCH_UPDATES_SQL = CLASSIFIED_AT_DEFAULT_DATE + """
, v AS (
  SELECT file_id, patient_id, 'Phone' AS update_type, lower(rtrim(new_phone, ' ')) AS v FROM classified
  WHERE patient_id IS NOT NULL AND new_phone IS NOT NULL AND trim(new_phone, ' ') <> ''
  UNION ALL
  SELECT file_id, patient_id, 'Address', lower(trim(new_address, ' ')) FROM classified
  WHERE patient_id IS NOT NULL AND new_address IS NOT NULL AND trim(new_address, ' ') <> ''
  UNION ALL
  SELECT file_id, patient_id, 'Birthdate', CAST(new_birthdate AS VARCHAR) FROM classified
  WHERE patient_id IS NOT NULL AND new_birthdate IS NOT NULL)
SELECT file_id, patient_id, update_type, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT v) AS BIGINT) AS distinct_values
FROM v GROUP BY file_id, patient_id, update_type HAVING count(DISTINCT v) >= 2
"""

UNRESOLVED_ART_IDS_SQL = CLASSIFIED_AT_DEFAULT_DATE + """
SELECT file_id, line_no, art_id,
  CASE WHEN trim(art_id, ' ') = '' THEN 'blank'
       WHEN EXISTS (SELECT 1 FROM patient_identifier i WHERE i.identifier_type = 4 AND i.voided = 1
                    AND lower(rtrim(i.identifier, ' ')) = lower(rtrim(c.art_id, ' '))) THEN 'voided'
       WHEN EXISTS (SELECT 1 FROM patient_identifier i WHERE i.identifier_type <> 4 AND i.voided = 0
                    AND lower(rtrim(i.identifier, ' ')) = lower(rtrim(c.art_id, ' '))) THEN 'other type'
       ELSE 'unknown' END AS reason
FROM classified c WHERE patient_id IS NULL
"""

CORRECTION_OUTCOMES_BY_UPLOADER_SQL = CLASSIFIED_AT_UPLOAD_DAY + """
, rows AS (
  SELECT file_id, 'Phone' AS update_type, phone_status AS status FROM classified
  WHERE new_phone IS NOT NULL AND trim(new_phone, ' ') <> ''
  UNION ALL SELECT file_id, 'Address', address_status FROM classified
  WHERE new_address IS NOT NULL AND trim(new_address, ' ') <> ''
  UNION ALL SELECT file_id, 'Birthdate', birthdate_status FROM classified
  WHERE new_birthdate IS NOT NULL)
SELECT uf.uploaded_by, r.update_type, CAST(count(*) AS BIGINT) AS supplied,
       CAST(count(*) FILTER (WHERE r.status = 'ready for update') AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE starts_with(r.status, 'skipped')) AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE starts_with(r.status, 'failed')) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE r.status = 'pending') AS BIGINT) AS pending
FROM rows r JOIN upload_files uf USING (file_id)
GROUP BY uf.uploaded_by, r.update_type
"""
