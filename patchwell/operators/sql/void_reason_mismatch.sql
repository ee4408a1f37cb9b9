-- Retired phones whose reason names a value the person never held as a phone.
SELECT a.person_attribute_id, a.person_id, substr(a.void_reason, 12) AS claimed
FROM person_attribute a
WHERE a.person_attribute_type_id = 8 AND a.voided = 1 AND starts_with(a.void_reason, 'New value: ')
  AND NOT EXISTS (SELECT 1 FROM person_attribute b
                  WHERE b.person_attribute_type_id = 8 AND b.person_id = a.person_id
                    AND b.value = substr(a.void_reason, 12))
