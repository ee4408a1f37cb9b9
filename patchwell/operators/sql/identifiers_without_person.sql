-- Active treatment numbers whose patient has no person row.
SELECT patient_identifier_id, patient_id, identifier
FROM patient_identifier i
WHERE identifier_type = 4 AND voided = 0
  AND NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = i.patient_id)
