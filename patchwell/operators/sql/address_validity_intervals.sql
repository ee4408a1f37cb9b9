-- Address versions as validity intervals, numbered within the person.
SELECT person_address_id, person_id, coalesce(address2, address1) AS text, preferred,
       date_created AS valid_from, CASE WHEN voided = 1 THEN date_voided END AS valid_to,
       CAST(row_number() OVER (PARTITION BY person_id ORDER BY date_created, person_address_id) AS INTEGER) AS version
FROM person_address
