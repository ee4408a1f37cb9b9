-- Per entry day: distinct requests, those over a day late, and the longest delay in seconds.
WITH r AS (SELECT DISTINCT request_id, entered_at, received_at FROM manual_updates),
d AS (SELECT CAST(entered_at AS DATE) AS day,
             CAST(floor(date_diff('microsecond', entered_at, received_at) / 1000000.0) AS BIGINT) AS delay FROM r)
SELECT day, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late,
       max(delay) AS max_delay_seconds
FROM d GROUP BY day
