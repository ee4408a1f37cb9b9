-- Every active preferred address with its compared line, spaces trimmed.
SELECT person_address_id, person_id, trim(coalesce(address2, address1), ' ') AS current_address
FROM person_address
WHERE voided = 0 AND preferred = 1
