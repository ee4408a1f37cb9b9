-- Phone versions as validity intervals, numbered within the person.
SELECT person_attribute_id, person_id, value, date_created AS valid_from,
       CASE WHEN voided = 1 THEN date_voided END AS valid_to, voided = 0 AS is_current,
       CAST(row_number() OVER (PARTITION BY person_id ORDER BY date_created, person_attribute_id) AS INTEGER) AS version
FROM person_attribute WHERE person_attribute_type_id = 8
