-- Active preferred addresses by which lines hold text; first layout that applies.
SELECT layout, CAST(count(*) AS BIGINT) AS addresses FROM (
  SELECT CASE
    WHEN address1 IS NULL AND address2 IS NULL THEN 'neither'
    WHEN address2 IS NULL THEN 'address1 only'
    WHEN address2 = '' AND address1 IS NOT NULL THEN 'address2 empty'
    WHEN address1 IS NULL THEN 'address2 only'
    ELSE 'both' END AS layout
  FROM person_address WHERE voided = 0 AND preferred = 1
) GROUP BY layout
