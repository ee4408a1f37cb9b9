WITH first_id AS (
    SELECT patient_id, arg_min(location_id, patient_identifier_id) AS location_id
    FROM patient_identifier WHERE identifier_type = 4 AND voided = 0 GROUP BY patient_id
), months AS (
    SELECT m AS month, m + INTERVAL 1 MONTH AS judged_at
    FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS s(m)
), patients AS (
    SELECT i.location_id, p.person_id, m.month, m.judged_at
    FROM person p JOIN first_id i ON i.patient_id = p.person_id JOIN months m ON p.date_created < m.judged_at
    WHERE p.voided = 0 AND p.dead = 0
), reached AS (
    SELECT DISTINCT a.person_id, m.month FROM person_attribute a JOIN months m
      ON a.date_created < m.judged_at AND (a.voided = 0 OR a.date_voided >= m.judged_at)
    WHERE a.person_attribute_type_id = 8 AND strlen(trim(a.value, ' ')) = 11 AND trim(a.value, ' ') LIKE '0%'
)
SELECT p.location_id, strftime(p.month, '%Y-%m') AS month, count(*) AS patients, count(r.person_id) AS reachable
FROM patients p LEFT JOIN reached r ON r.person_id = p.person_id AND r.month = p.month
GROUP BY p.location_id, p.month
