-- Phone versions created and retired per month, with persons changed.
WITH ev AS (
  SELECT person_id, strftime(date_created, '%Y-%m') AS month, true AS created
  FROM person_attribute WHERE person_attribute_type_id = 8
  UNION ALL
  SELECT person_id, strftime(date_voided, '%Y-%m'), false
  FROM person_attribute WHERE person_attribute_type_id = 8 AND voided = 1 AND date_voided IS NOT NULL)
SELECT month, CAST(count(*) FILTER (WHERE created) AS BIGINT) AS created,
       CAST(count(*) FILTER (WHERE NOT created) AS BIGINT) AS retired,
       CAST(count(DISTINCT person_id) FILTER (WHERE NOT created) AS BIGINT) AS persons_changed
FROM ev GROUP BY month
