-- Persons whose latest phone retirement time is shared by two or more rows.
WITH r AS (SELECT person_id, date_voided FROM person_attribute
           WHERE person_attribute_type_id = 8 AND voided = 1 AND date_voided IS NOT NULL),
l AS (SELECT person_id, max(date_voided) AS latest_date_voided FROM r GROUP BY person_id)
SELECT l.person_id, l.latest_date_voided, CAST(count(*) AS BIGINT) AS tied_rows
FROM l JOIN r ON r.person_id = l.person_id AND r.date_voided = l.latest_date_voided
GROUP BY l.person_id, l.latest_date_voided HAVING count(*) >= 2
