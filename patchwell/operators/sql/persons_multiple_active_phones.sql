-- Persons with two or more active phones and their distinct normalized values.
SELECT person_id, CAST(count(*) AS BIGINT) AS active_phones,
       CAST(count(DISTINCT lower(trim(value, ' '))) AS BIGINT) AS distinct_values
FROM person_attribute
WHERE person_attribute_type_id = 8 AND voided = 0
GROUP BY person_id
HAVING count(*) >= 2
