-- Active treatment numbers that differ from their upper-cased, space-trimmed form.
SELECT patient_identifier_id, patient_id, identifier,
       CASE WHEN trim(identifier, ' ') = identifier THEN 'case'
            WHEN upper(identifier) = identifier THEN 'space'
            ELSE 'both' END AS kind
FROM patient_identifier
WHERE identifier_type = 4 AND voided = 0 AND identifier <> upper(trim(identifier, ' '))
