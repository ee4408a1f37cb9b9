-- Persons with two or more active preferred addresses.
SELECT person_id, CAST(count(*) AS BIGINT) AS preferred_addresses
FROM person_address WHERE voided = 0 AND preferred = 1
GROUP BY person_id HAVING count(*) >= 2
