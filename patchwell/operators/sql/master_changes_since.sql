-- Versioned rows created, changed or retired after 2025-01-01, with their latest change.
SELECT 'person_attribute' AS source, person_attribute_id AS row_id, person_id,
       greatest(date_created, date_changed, date_voided) AS last_change
FROM person_attribute
WHERE date_created > TIMESTAMP '2025-01-01' OR date_changed > TIMESTAMP '2025-01-01'
   OR date_voided > TIMESTAMP '2025-01-01'
UNION ALL
SELECT 'person_address', person_address_id, person_id, greatest(date_created, date_changed, date_voided)
FROM person_address
WHERE date_created > TIMESTAMP '2025-01-01' OR date_changed > TIMESTAMP '2025-01-01'
   OR date_voided > TIMESTAMP '2025-01-01'
