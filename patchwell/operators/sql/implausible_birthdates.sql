-- Living records with a missing, future (after 2025-07-01) or pre-1900 birthdate.
SELECT person_id, birthdate, reason FROM (
  SELECT person_id, birthdate, CASE
    WHEN birthdate IS NULL THEN 'missing'
    WHEN birthdate > DATE '2025-07-01' THEN 'future'
    WHEN year(birthdate) < 1900 THEN 'too old' END AS reason
  FROM person WHERE voided = 0
) WHERE reason IS NOT NULL
