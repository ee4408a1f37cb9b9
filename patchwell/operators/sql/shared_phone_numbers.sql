-- Trimmed active phone texts held by two or more persons.
SELECT phone, CAST(count(DISTINCT person_id) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT person_id, trim(value, ' ') AS phone FROM person_attribute
      WHERE person_attribute_type_id = 8 AND voided = 0)
WHERE phone IS NOT NULL AND phone <> ''
GROUP BY phone
HAVING count(DISTINCT person_id) >= 2
