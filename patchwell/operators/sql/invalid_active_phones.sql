-- Active phones a batch would reject or that are not all digits; first reason wins.
SELECT person_attribute_id, person_id, value, reason FROM (
  SELECT person_attribute_id, person_id, value,
    CASE
      WHEN value IS NULL OR trim(value, ' ') = '' THEN 'blank'
      WHEN strlen(trim(value, ' ')) <> 11 THEN 'length'
      WHEN NOT starts_with(trim(value, ' '), '0') THEN 'prefix'
      WHEN NOT regexp_full_match(trim(value, ' '), '[0-9]*') THEN 'non-digit'
    END AS reason
  FROM person_attribute
  WHERE person_attribute_type_id = 8 AND voided = 0
) WHERE reason IS NOT NULL
