-- Missing locality parts of active preferred addresses per stored country.
SELECT country, CAST(count(*) AS BIGINT) AS addresses,
       CAST(count(*) FILTER (WHERE city_village IS NULL) AS BIGINT) AS missing_city,
       CAST(count(*) FILTER (WHERE state_province IS NULL) AS BIGINT) AS missing_state
FROM person_address WHERE voided = 0 AND preferred = 1
GROUP BY country
