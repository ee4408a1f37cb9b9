-- Retired rows without a retirement time, from both versioned tables.
SELECT 'person_attribute' AS source, person_attribute_id AS row_id, person_id
FROM person_attribute WHERE voided = 1 AND date_voided IS NULL
UNION ALL
SELECT 'person_address', person_address_id, person_id
FROM person_address WHERE voided = 1 AND date_voided IS NULL
