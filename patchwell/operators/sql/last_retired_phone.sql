-- Per person, the retired phone with the latest date_voided (NULL dates last), ties by value
-- descending with NULL values last.
SELECT person_id, old_value, date_voided FROM (
  SELECT person_id, value AS old_value, date_voided,
         row_number() OVER (PARTITION BY person_id
                            ORDER BY date_voided DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM person_attribute WHERE person_attribute_type_id = 8 AND voided = 1
) WHERE rn = 1
