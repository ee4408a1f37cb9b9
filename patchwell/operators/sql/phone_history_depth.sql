-- Number of persons per count of phone versions.
SELECT versions, CAST(count(*) AS BIGINT) AS persons FROM (
  SELECT person_id, CAST(count(*) AS BIGINT) AS versions FROM person_attribute
  WHERE person_attribute_type_id = 8 GROUP BY person_id) GROUP BY versions
