-- Treatment-number keys naming two or more patients.
SELECT lower(rtrim(identifier, ' ')) AS identifier_key,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients, min(patient_id) AS lowest_patient_id
FROM patient_identifier WHERE identifier_type = 4 AND voided = 0
GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2
