-- Every active phone attribute, value unchanged.
SELECT person_attribute_id, person_id, value
FROM person_attribute
WHERE person_attribute_type_id = 8 AND voided = 0
