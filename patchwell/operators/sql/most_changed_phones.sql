-- The 100 persons with the most retired phones, ties by person id.
SELECT CAST(row_number() OVER (ORDER BY retired DESC, person_id) AS INTEGER) AS rank, person_id, retired
FROM (SELECT person_id, CAST(count(*) AS BIGINT) AS retired FROM person_attribute
      WHERE person_attribute_type_id = 8 AND voided = 1 GROUP BY person_id)
ORDER BY retired DESC, person_id LIMIT 100
