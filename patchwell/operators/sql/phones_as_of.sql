-- Phones valid at 2024-01-01 00:00:00.
SELECT person_attribute_id, person_id, value FROM person_attribute
WHERE person_attribute_type_id = 8 AND date_created <= TIMESTAMP '2024-01-01 00:00:00'
  AND (voided = 0 OR (voided = 1 AND date_voided > TIMESTAMP '2024-01-01 00:00:00'))
