-- Per person, the text of the retired address with the latest date_voided, same tie-breaks.
SELECT person_id, old_value, date_voided FROM (
  SELECT person_id, coalesce(address2, address1) AS old_value, date_voided,
         row_number() OVER (PARTITION BY person_id
                            ORDER BY date_voided DESC NULLS LAST,
                                     coalesce(address2, address1) DESC NULLS LAST) AS rn
  FROM person_address WHERE voided = 1
) WHERE rn = 1
