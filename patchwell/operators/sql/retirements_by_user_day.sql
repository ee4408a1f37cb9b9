-- Retirements per acting user and day across both versioned tables.
WITH r AS (
  SELECT voided_by, CAST(date_voided AS DATE) AS day, 1 AS a, 0 AS b FROM person_attribute
  WHERE voided = 1 AND date_voided IS NOT NULL
  UNION ALL
  SELECT voided_by, CAST(date_voided AS DATE), 0, 1 FROM person_address
  WHERE voided = 1 AND date_voided IS NOT NULL)
SELECT voided_by, day, CAST(sum(a) AS BIGINT) AS attribute_rows, CAST(sum(b) AS BIGINT) AS address_rows
FROM r GROUP BY voided_by, day
