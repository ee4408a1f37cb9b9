-- Retired addresses still marked preferred, per person.
SELECT person_id, CAST(count(*) AS BIGINT) AS rows, max(date_voided) AS latest_date_voided
FROM person_address WHERE voided = 1 AND preferred = 1
GROUP BY person_id
