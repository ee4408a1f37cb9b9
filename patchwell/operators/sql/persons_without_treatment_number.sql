-- Living records without an active treatment number, with their other active identifiers.
SELECT p.person_id,
       CAST((SELECT count(*) FROM patient_identifier i WHERE i.patient_id = p.person_id
             AND i.voided = 0 AND i.identifier_type <> 4) AS BIGINT) AS other_identifiers
FROM person p
WHERE p.voided = 0 AND NOT EXISTS (
  SELECT 1 FROM patient_identifier i
  WHERE i.patient_id = p.person_id AND i.identifier_type = 4 AND i.voided = 0)
