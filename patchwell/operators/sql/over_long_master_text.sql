-- Address rows with a line longer than 255 characters.
SELECT person_address_id, person_id,
       CAST(greatest(coalesce(length(address1), 0), coalesce(length(address2), 0)) AS INTEGER) AS longest
FROM person_address
WHERE length(address1) > 255 OR length(address2) > 255
